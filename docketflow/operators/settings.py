"""Validate account settings and join them to DataFrames by account."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    explode,
    lit,
    nullif,
    split,
)

from docketflow.functions.columns import (
    is_non_empty,
    concat_matching_names,
    or_empty,
    coalesce_false,
)
from docketflow.operators.joins import join_lookup
from docketflow.protocol import REQUIRED_SETTINGS
from docketflow.sources.tables import read_tables

SECRET_SETTINGS = tuple(name for name in REQUIRED_SETTINGS if name.endswith("_ref"))

# Predicate that checks whether the named secret is set.
SecretCheck = Callable[[Column], Column]

# Default endpoint paths, overridable per account. Feed paths are relative to `provider_url`;
# the API description path is resolved against `sink_url`.
DEFAULT_PATHS = {
    "pub_poll_path": "publications",
    "pub_confirm_path": "publications/confirm",
    "dist_poll_path": "distributions",
    "dist_confirm_path": "distributions/confirm",
    "api_description_path": "/api/description",
}


@dataclass(frozen=True)
class Settings:
    """Per-account URLs, logins and secret names.

    A non-empty value in the ``accounts`` table overrides the one in ``shared``. The table is
    optional when all accounts use the same case system and provider login.
    """

    accounts: DataFrame | None = None
    shared: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, shared: Mapping[str, str] | None = None
    ) -> "Settings":
        """Load settings from ``accounts``, joined with the endpoint paths in ``deployments``."""
        accounts, deployments = read_tables(spark, data_dir, "accounts", "deployments")
        return cls(accounts.join(deployments, "account_id", "left"), shared or {})

    def secret_names(self, spark: SparkSession) -> DataFrame:
        """Return the distinct secret names in the settings. An empty string means no secret."""
        name_cols = [lit(self.shared.get(setting)) for setting in SECRET_SETTINGS]
        df = spark.sql("SELECT 1 AS shared")
        if self.accounts is not None:
            name_cols += [
                col(name) for name in SECRET_SETTINGS if name in self.accounts.columns
            ]
            df = df.unionByName(self.accounts, allowMissingColumns=True)
        return df.select(explode(array(*map(or_empty, name_cols)))).distinct()

    def attach(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Add the named settings as columns, looked up by ``account_id``; null where unset."""
        defaults = {**DEFAULT_PATHS, **self.shared}
        values = {name: lit(defaults.get(name)).cast("string") for name in names}
        if self.accounts is not None:
            overrides = [name for name in names if name in self.accounts.columns]
            df = join_lookup(
                df, self.accounts.select("account_id", *overrides), ["account_id"]
            )
            values |= {
                name: coalesce(nullif(name, lit("")), values[name])
                for name in overrides
            }
        return df.withColumns(values)

    def with_faults(
        self, df: DataFrame, required: Sequence[str], is_set: SecretCheck
    ) -> DataFrame:
        """Validate each row's account settings, adding two error columns and a ``can_run`` flag.

        ``missing_settings`` lists the required settings that are null or empty (all of them for
        an unknown account). ``unset_secrets`` lists those that reference a secret that is not set.
        """
        secrets = (name for name in required if name in SECRET_SETTINGS)
        missing = _missing_settings(required)
        unset = concat_matching_names(
            {name: is_non_empty(name) & ~is_set(col(name)) for name in secrets}
        )
        can_run = (missing == "") & (unset == "")
        validation_cols = {
            "missing_settings": missing,
            "unset_secrets": unset,
            "can_run": can_run,
        }
        return self.attach(df, required).withColumns(validation_cols).drop(*required)

    def runnable(
        self, df: DataFrame, required: Sequence[str], is_set: SecretCheck
    ) -> DataFrame:
        """Return rows whose account has all required settings and the secrets they reference."""
        return (
            self.with_faults(df, required, is_set).filter("can_run").select(*df.columns)
        )

    def unrunnable(
        self, df: DataFrame, required: Sequence[str], is_set: SecretCheck
    ) -> DataFrame:
        """Return rows that fail validation, with the error columns from :meth:`with_faults`."""
        return (
            self.with_faults(df, required, is_set).filter("NOT can_run").drop("can_run")
        )


def is_declared(name: Column) -> Column:
    """Check whether ``secret_names`` contains this exact name. False if the array is null."""
    return coalesce_false(array_contains("secret_names", name))


def missing_required(
    accounts: DataFrame,
    required: Sequence[str] = REQUIRED_SETTINGS,
    key: str = "account_id",
) -> DataFrame:
    """Return accounts with null or empty required columns, and the names of those columns."""
    return (
        accounts.select(key, _missing_settings(required).alias("missing"))
        .filter("missing != ''")
        .withColumn("missing_count", array_size(split("missing", ", ")))
    )


def _missing_settings(required: Sequence[str]) -> Column:
    return concat_matching_names({name: ~is_non_empty(name) for name in required})
