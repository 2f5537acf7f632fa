"""Read and write published forecasts, stored as both CSV and JSON Lines."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import MissingOutputError
from shelfcast.operators.forecast import forecast_sort_order
from shelfcast.schemas import invert_header_mapping, get_forecast_headers
from shelfcast.sources import storage
from shelfcast.sources.csv_files import CSV_DIALECT, QUOTED_LINE_BREAKS, write_csv
from shelfcast.sources.scratch import checkpoint

FORMATS = ("csv", "json")


def _escape_store_folder_name(store: str) -> str:
    """Return a store's partition folder name, percent-encoding special ASCII characters."""
    return "store=" + re.sub(
        r"(?![\w-])[\x00-\x7f]", lambda match: f"%{ord(match[0]):02X}", store
    )


@dataclass(frozen=True)
class ForecastFiles:
    """The CSV and JSON output paths of a forecast, and its product key column."""

    csv: str
    json: str
    key: str = "pno"

    @classmethod
    def under(cls, folder: str, key: str = "pno") -> "ForecastFiles":
        """Create an instance that uses the ``csv`` and ``json`` subfolders of ``folder``."""
        return cls(f"{folder}/csv", f"{folder}/json", key)

    @property
    def folders(self) -> list[str]:
        """The CSV and JSON output paths."""
        return [self.csv, self.json]

    def of_store(self, store: str) -> "ForecastFiles":
        """Return one store's partition paths, which can be overwritten independently."""
        return ForecastFiles(
            *[f"{path}/{_escape_store_folder_name(store)}" for path in self.folders],
            self.key,
        )

    def require_writable(self, spark: SparkSession) -> None:
        """Raise if the output paths overlap or contain anything other than previous output."""
        storage.require_disjoint_paths(spark, self.folders)
        for folder in self.folders:
            storage.require_replaceable(spark, folder)

    def write(self, forecast: DataFrame, by_store: bool = False) -> DataFrame:
        """Overwrite both outputs, even with an empty forecast, so that neither goes stale.

        Rows are sorted by forecast_date (a Monday), then sell_probability if present, then product.
        Returns the written rows, checkpointed so that they no longer depend on their inputs.
        """
        self.require_writable(forecast.sparkSession)
        headers = get_forecast_headers(self.key)
        partition_columns = ["store"] if by_store else []
        is_scored = "sell_probability" in forecast.columns
        sort_order = (
            forecast_sort_order(self.key) if is_scored else ["forecast_date", self.key]
        )
        sorted_df = forecast.orderBy(*partition_columns, *sort_order).select(
            *headers, *partition_columns
        )
        sorted_df = checkpoint(sorted_df, outlast_scope=True)
        records = sorted_df.withColumnsRenamed(headers)
        write_csv(records, self.csv, partition_columns)
        json_writer = storage.create_overwrite_writer(records, self.json)
        json_writer.save(
            format="json", partitionBy=partition_columns, ignoreNullFields=False
        )
        return sorted_df

    def read(
        self,
        spark: SparkSession,
        file_format: str = "json",
        key_type: str = "string",
        by_store: bool = False,
    ) -> DataFrame:
        """Read the saved forecast. Only JSON can tell an empty product name from a null one."""
        path = getattr(self, file_format)
        if not storage.is_complete(spark, path):
            raise MissingOutputError(
                f"the saved forecast at {path} is missing or incomplete"
            )
        headers = get_forecast_headers(self.key)
        column_types = dict(
            zip(headers.values(), ["date", key_type, "string", "double"])
        )
        if by_store:
            column_types["store"] = "string"
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
        options = {**CSV_DIALECT, **QUOTED_LINE_BREAKS} if file_format == "csv" else {}
        records = spark.read.load(path, file_format, schema, mode="FAILFAST", **options)
        forecast = records.withColumnsRenamed(invert_header_mapping(headers))
        # Keys and stores are never null, so a null here was written as an empty string.
        return forecast.fillna(
            "", [name for name in forecast.columns if name != "product_name"]
        )


def as_json_records(forecast: DataFrame, key: str = "pno") -> DataFrame:
    """Serialize the four forecast columns into a ``record`` column matching the JSON output."""
    headers = get_forecast_headers(key)
    fields = F.struct(*[F.col(name).alias(header) for name, header in headers.items()])
    record = F.to_json(fields, {"ignoreNullFields": "false"})
    return forecast.withColumn("record", record).drop(*headers)
