"""wattline: household energy analytics on Apache Spark.

Customers own service locations; locations hold devices of catalogued appliance
models; devices send events; zip codes have hourly prices.  Every job in this
package is a DataFrame plan over those tables, computed for all customers at
once, with the owner keys (cid, lid, dev_id, zcode) kept as output columns.
"""

from wattline.session import build_session, shared_dir
from wattline.sources.parquet import Tables, load_tables

__all__ = ["Tables", "build_session", "load_tables", "shared_dir"]
