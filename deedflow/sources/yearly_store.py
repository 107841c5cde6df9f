"""Parquet storage for the sales table, partitioned by contract year."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from deedflow.sources.storage import overwrite_writer
from deedflow.sources.tables import TABLE_SCHEMAS


@dataclass(frozen=True)
class YearPartitionedStore:
    """Sales partitioned by ``contract_year``, so date queries and reloads only access the relevant partitions.

    Sales without a contract date are stored in the null partition.
    """

    spark: SparkSession
    path: str
    schema: str = TABLE_SCHEMAS["sale_history"]

    def create(self, sales: DataFrame) -> None:
        """Write ``sales`` as a new table. The path must not exist."""
        self._by_year(sales).parquet(self.path)

    def replace_year(self, sales: DataFrame, year: int) -> None:
        """Overwrite one year's partition with its rows from ``sales``. Old rows remain until the new are written."""
        year_sales = sales.filter(
            col("contract_date").between(date(year, 1, 1), date(year, 12, 31))
        )
        if year_sales.isEmpty():
            overwrite_writer(year_sales, f"{self.path}/contract_year={year}").save(
                format="parquet"
            )
        else:
            self._by_year(year_sales).option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(self.path, mode="overwrite")

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read the stored sales, optionally within an inclusive date range. Partitions outside it are pruned."""
        sales = self.spark.read.schema(f"{self.schema}, contract_year int").parquet(
            self.path
        )
        if start:
            sales = sales.filter(
                (col("contract_year") >= start.year) & (col("contract_date") >= start)
            )
        if end:
            sales = sales.filter(
                (col("contract_year") <= end.year) & (col("contract_date") <= end)
            )
        return sales

    def describe(self) -> DataFrame:
        """Return one row of control totals for each non-empty year partition."""
        return (
            self.read()
            .groupBy("contract_year")
            .agg(
                count("*").alias("n_sales"),
                count_distinct("property_id").alias("n_properties"),
                F.sum("purchase_price").alias("total_price"),
            )
        )

    @staticmethod
    def _by_year(sales: DataFrame) -> DataFrameWriter:
        # Rebalancing coalesces a small partition into one file and splits a large one across multiple tasks.
        rebalanced_df = sales.withColumn("contract_year", F.year("contract_date")).hint(
            "rebalance", "contract_year"
        )
        return rebalanced_df.write.partitionBy("contract_year")
