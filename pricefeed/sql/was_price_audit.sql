with loads as (
    select *, coalesce(discounted_price_rand, price_rand) as price,
           row_number() over (partition by batch_id, seq order by ingested_at, id) as load
    from product_price
), offers as (
    select * from loads where load = 1 and product_name is not null and price_rand is not null
), claims as (
    select c.vendor,
           (select max(h.price) from offers h where h.vendor = c.vendor and h.product_name = c.product_name and h.observed_at < c.observed_at) as charged,
           c.original_price_rand as claimed
    from offers c where c.original_price_rand > c.price
)
select vendor, count(*) as claims, count(charged) as checkable, count(*) filter (where charged >= claimed) as backed,
       (count(charged) - count(*) filter (where charged >= claimed)) / nullif(count(charged), 0)::double as unbacked_share
from claims group by vendor
