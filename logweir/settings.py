"""Deployment settings, read from environment variables."""

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from logweir.functions.times import Duration
from logweir.sources.database import Database, SqlServingTable
from logweir.sources.serving import FolderServingTable, ServingTable
from logweir.sources.topics import FolderTopic, KafkaTopic, Topic

# Maps each setting to its environment variable.
ENV_VARS = {
    "brokers": "BOOTSTRAP_SERVERS",
    "topic_name": "KAFKA_TOPIC",
    "master": "SPARK_MASTER_URL",
    "database_url": "MARIADB_URL",
    "database_user": "MARIADB_USER",
    "database_password": "MARIADB_PASSWORD",
    "table_name": "SERVING_TABLE",
    "topic_folder": "TOPIC_FOLDER",
    "serving_folder": "SERVING_FOLDER",
}


class SettingsError(ValueError):
    """Raised when a required setting is missing or two settings conflict."""


@dataclass(frozen=True)
class Settings:
    """Connection settings for the Spark cluster, the log topic and the serving table."""

    brokers: str | None = None
    topic_name: str = "server-logs"
    master: str | None = None
    database_url: str | None = None
    database_user: str | None = None
    database_password: str | None = field(default=None, repr=False)
    table_name: str = "log_data"
    topic_folder: str | None = None
    serving_folder: str | None = None

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "Settings":
        """Load settings from the variables in `ENV_VARS`. Empty variables are treated as unset."""
        return cls(
            **{
                name: environment[env_var]
                for name, env_var in ENV_VARS.items()
                if environment.get(env_var)
            }
        )

    def database(self) -> Database | None:
        """Return the serving database, or None if it is not configured."""
        return (
            Database(self.database_url, self.database_user, self.database_password)
            if self.database_url
            else None
        )

    def topic(
        self, spark: SparkSession, options: Mapping[str, str] | None = None
    ) -> Topic:
        """Return the log topic, backed by either Kafka or a directory."""
        self._require_one("brokers", "topic_folder")
        if self.brokers:
            return KafkaTopic(spark, self.brokers, self.topic_name, options or {})
        return FolderTopic(spark, self.topic_folder, options or {})

    def serving_table(
        self, spark: SparkSession, create: bool = False, grace: Duration | None = None
    ) -> ServingTable:
        """Return the database- or directory-backed serving table. Only writers need permission to `create` it."""
        self._require_one("database_url", "serving_folder")
        if self.serving_folder:
            return FolderServingTable(spark, self.serving_folder, grace)
        table = SqlServingTable(spark, self.database(), self.table_name)
        return table.create() if create else table

    def _require_one(self, first: str, second: str) -> None:
        if bool(getattr(self, first)) == bool(getattr(self, second)):
            raise SettingsError(
                f"set exactly one of {ENV_VARS[first]} and {ENV_VARS[second]}"
            )
