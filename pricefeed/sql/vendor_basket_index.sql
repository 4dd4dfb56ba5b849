with offers as (
    select *, observed_at::date as day, coalesce(discounted_price_rand, price_rand) as price
    from product_price where product_name is not null and price_rand is not null
), basket as (
    select product_name from offers group by product_name
    having 2 * count(distinct vendor) >= (select count(distinct vendor) from offers)
), daily as (
    select vendor, product_name, day, arg_max(price, (observed_at, batch_id, seq, id)) as price
    from offers where product_name in (select product_name from basket) group by all
), grid as (
    select v.vendor, v.product_name, d.day from (select distinct vendor, product_name from daily) v, (select distinct day from offers) d
), held as (
    select g.vendor, g.product_name, g.day, p.price from grid g asof join daily p
    on g.vendor = p.vendor and g.product_name = p.product_name and g.day >= p.day
), means as (
    select product_name, day, avg(price::double) as mean from held group by all
)
select vendor, day as price_date, count(*) as products_priced, sum(price)::decimal(20, 2) as basket_cost_rand,
       sum(price)::double / nullif(sum(mean), 0) as index_vs_all
from held join means using (product_name, day) group by all
