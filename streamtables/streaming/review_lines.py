"""Each review with the order lines of its checkout as they stood when it was written.

Both feeds are read as streams of signed rows: every version of an order line with the commit
times between which it was valid, and every review as first written.  They are joined by
checkout and time.  If an older order change lands late, it cuts a version
short, and the join retracts and replaces what was published for the reviews of that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtables.operators import changelog as cl
from streamtables.sources.tables import if_written
from streamtables.streaming.feed_rows import Feed, SignedRows, first_row, row_versions, run_signed_rows

ORDER = T.StructType([f for f in cl.ORDER_SCHEMA.fields if f.name in ("id", "orderInformationId", "productId", "productCount", "priceSum", "receiverAddress")])
REVIEW = T.StructType([f for f in cl.REVIEW_SCHEMA.fields if f.name in ("id", "described", "comment", "orderInformationId")])
COLUMNS = (
    "review_id long, order_id long, written_ms long, described int, comment string, orderInformationId string, "
    "productId int, productCount int, priceSum decimal(10,2), receiverAddress string"
)


def run_review_lines(spark: SparkSession, orders: DataFrame, reviews: DataFrame, work: str) -> None:
    """Publish the signed changes of the joined rows that all available messages make."""
    rows = SignedRows({"orders": Feed(orders, ORDER, row_versions), "reviews": Feed(reviews, REVIEW, first_row)}, work)

    def join(lines: DataFrame, written: DataFrame) -> DataFrame:
        at = F.col("r._from")
        live = (F.col("o.orderInformationId") == F.col("r.orderInformationId")) & (at >= F.col("o._from")) & (at < F.col("o._to"))
        return lines.alias("o").join(written.alias("r"), live).select(
            F.col("r.id").alias("review_id"), F.col("o.id").alias("order_id"), at.alias("written_ms"), "r.described", "r.comment",
            "o.orderInformationId", "o.productId", "o.productCount", "o.priceSum", "o.receiverAddress", (F.col("o._w") * F.col("r._w")).alias("_w"),
        )

    def publish(own: SparkSession, batch_id: int) -> None:
        rows.joined(own, "orders", "reviews", batch_id, join).write.mode("overwrite").parquet(f"{work}/changes/batch={batch_id}")

    run_signed_rows(spark, rows, publish)


def review_lines(spark: SparkSession, work: str) -> DataFrame:
    """The joined rows after all published changes."""
    stored = if_written(lambda: spark.read.schema(f"{COLUMNS}, _w int").parquet(f"{work}/changes"))
    if stored is None:
        return spark.createDataFrame([], COLUMNS)
    return cl.net_rows(stored, [c for c in stored.columns if c not in ("_w", "batch")]).drop("net")
