"""Parallel JDBC reads and writes for relational database tables."""

import logging
import uuid
from collections.abc import Mapping
from contextlib import closing, suppress
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.functions.numeric import is_finite

# Database config keys consist of this prefix followed by ``url`` or any Spark JDBC option.
SETTINGS_PREFIX = "spark.pedalcast.jdbc."

MAX_WRITE_ATTEMPTS = 3

_SHARD_COLUMN = "read_shard"
_NUM_SHARDS = 4096

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A JDBC database and its connection settings. ``options`` are Spark's JDBC options."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Create an instance from the session's ``spark.pedalcast.jdbc.*`` settings.

        In local mode, fall back to an embedded in-memory Derby database if no URL is set.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" in options:
            url = options.pop("url")
            connections = options.pop("numPartitions", cls.connections)
            return cls(url, options, int(connections))
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SETTINGS_PREFIX}url to a database that all executors reach"
            )
        return cls("jdbc:derby:memory:pedalcast;create=true")

    def replace(self, table: str, df: DataFrame, key: str) -> None:
        """Write to a staging table, then swap it in for the target table in one transaction.

        A failed write leaves the existing table intact. A hash of ``key`` is stored in an extra
        indexed integer column, which ``read`` uses as its partition column.
        """
        spark = df.sparkSession
        staging_table = f"{table}_staging"
        df, expected_count = self._storable(df)
        options = {
            "batchsize": "10000",
            **self.options,
            "numPartitions": str(self.connections),
        }
        sharded_df = df.withColumn(
            _SHARD_COLUMN, F.pmod(F.xxhash64(key), F.lit(_NUM_SHARDS)).cast("int")
        )
        # Verify the row count: a task lost after committing is retried and writes duplicates.
        for _ in range(MAX_WRITE_ATTEMPTS):
            sharded_df.write.jdbc(
                self.url, staging_table, mode="overwrite", properties=options
            )
            if (actual_count := self.count(spark, staging_table)) == expected_count:
                self._swap_in(spark, staging_table, table)
                return
        raise RuntimeError(
            f"{staging_table} holds {actual_count} rows after writing {expected_count}"
        )

    def count(self, spark: SparkSession, table: str) -> int:
        """Return a table's row count, pushing the aggregation down to the database."""
        query = f"(SELECT count(*) AS stored_rows FROM {table}) counted"
        return spark.read.jdbc(self.url, query, properties=dict(self.options)).first()[
            0
        ]

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a whole table, in parallel if ``replace`` wrote it, otherwise over one connection."""
        df = spark.read.jdbc(self.url, table, properties=dict(self.options))
        if _SHARD_COLUMN not in df.columns:
            return df
        return spark.read.jdbc(
            self.url,
            table,
            _SHARD_COLUMN,
            0,
            _NUM_SHARDS,
            self.connections,
            properties=dict(self.options),
        ).drop(_SHARD_COLUMN)

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _storable(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Return the DataFrame, with non-finite doubles set to null for Derby, and its row count."""
        double_columns = [
            name
            for name, data_type in df.dtypes
            if data_type == "double" and self._is_derby
        ]
        row_count, *non_finite_counts = df.agg(
            F.count("*"), *[F.count_if(~is_finite(c)) for c in double_columns]
        ).first()
        if any(non_finite_counts):
            logger.warning(
                "Derby has neither NaN nor infinity: %d values become null",
                sum(non_finite_counts),
            )
        return (
            df.withColumns({c: F.when(is_finite(c), df[c]) for c in double_columns}),
            row_count,
        )

    def _swap_in(self, spark: SparkSession, staging_table: str, table: str) -> None:
        jvm = spark.sparkContext._jvm
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        index_spec = f"shard_{uuid.uuid4().hex[:16]} ON {staging_table} ({dialect.quoteIdentifier(_SHARD_COLUMN)})"
        rename_sql = (
            "RENAME TABLE {} TO {}" if self._is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            execute = connection.createStatement().execute
            execute(f"CREATE INDEX {index_spec}")
            statements = [rename_sql.format(staging_table, table.rpartition(".")[2])]
            # This zero-row query fails only if the table does not exist.
            with suppress(Py4JJavaError):
                execute(dialect.getTableExistsQuery(table))
                statements.insert(0, f"DROP TABLE {table}")
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    execute(statement)
                connection.commit()
            finally:
                connection.rollback()
