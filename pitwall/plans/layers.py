"""Lakehouse layout: five layer namespaces and a landing folder."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from pitwall.sources import storage
from pitwall.sources.catalog import quote_identifier
from pitwall.sources.tables import Table, create_namespace

CIRCUITS_TABLE = "circuits"
RACES_TABLE = "races"
SILVER_TABLE = "circuits_transformed"
GOLD_TABLE = "season_summary"


@dataclass(frozen=True)
class Layers:
    """Naming configuration for a deployment. Each namespace is stored in a subfolder of `root`, on shared storage."""

    root: str
    catalog: str = "spark_catalog"
    raw: str = "raw"
    bronze: str = "bronze"
    silver: str = "silver"
    golden: str = "golden"
    exploratory: str = "exploratory"
    gold_name: str = GOLD_TABLE

    @classmethod
    def prefixed(
        cls, root: str, prefix: str, catalog: str = "spark_catalog"
    ) -> "Layers":
        """Return layers with prefixed schema names, such as `dev_bronze`, so deployments can share a catalog."""
        return cls(root, catalog, *(prefix + schema for schema in cls(root).schemas))

    @property
    def schemas(self) -> tuple[str, ...]:
        return self.raw, self.bronze, self.silver, self.golden, self.exploratory

    @property
    def landing_folder(self) -> str:
        return f"{self.root}/landing"

    def prepare(self, spark: SparkSession) -> "Layers":
        """Create the namespaces and the landing folder if they don't exist."""
        root = storage.qualify_path(spark, self.root)
        for schema in self.schemas:
            create_namespace(spark, self.catalog, schema, f"{root}/{schema}")
        storage.create_directory(spark, self.landing_folder)
        return self

    def table(self, spark: SparkSession, schema: str, name: str) -> Table:
        return Table(spark, self.catalog, schema, name)

    def all_tables(self, spark: SparkSession) -> list[Table]:
        return [
            self.table(spark, schema, table_info.name)
            for schema in self.schemas
            for table_info in spark.catalog.listTables(
                quote_identifier(self.catalog, schema)
            )
            if not table_info.isTemporary
        ]

    def circuits_table(self, spark: SparkSession) -> Table:
        return self.table(spark, self.bronze, CIRCUITS_TABLE)

    def races_table(self, spark: SparkSession) -> Table:
        return self.table(spark, self.bronze, RACES_TABLE)

    def silver_table(self, spark: SparkSession) -> Table:
        return self.table(spark, self.silver, SILVER_TABLE)

    def gold_table(self, spark: SparkSession) -> Table:
        return self.table(spark, self.golden, self.gold_name)
