"""pricefeed: Spark jobs for multi-vendor retail price feeds.

Raw vendor JSON is landed untouched, parsed once, checked for schema drift,
harmonized into one table of price observations (silver) and turned into
marts: price comparison, vendor position, daily trend and a drift feed.
Every operator is a DataFrame -> DataFrame function; I/O stays at the edges
in ``pricefeed.sources``.
"""

from pricefeed.session import configure_session, shared_dir

__all__ = ["configure_session", "shared_dir"]
