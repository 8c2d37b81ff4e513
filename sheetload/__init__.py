"""sheetload: spreadsheet report exports to warehouse tables, on Spark.

The library reads report sheets (as a cell grid or straight from .xlsx
workbooks), cleans them by a declared layout, types them, and loads them
into warehouse tables by full replacement, insert-or-update on a unique key,
or a key-split upsert. It also turns captured HTTP traffic of the reporting
application into request/response logs, a latest-body store and alerts, in
batch or with Structured Streaming.

Every public function takes and returns Spark DataFrames; table rows never
pass through the driver.
"""

__all__ = ["presets", "spec"]
