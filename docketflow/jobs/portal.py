"""Analysis of portal job runs from their recorded HTTP exchanges. No requests are sent."""

from pyspark.sql import DataFrame, SparkSession

from docketflow.operators import portal
from docketflow.session import resolve_output_dir
from docketflow.sources.outputs import append_new, publish_snapshot
from docketflow.sources.tables import read_tables, table_path


def portal_job_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify each portal run by where it stopped or whether its scheduled job was accepted.

    Writes ``login_forms`` (without passwords), ``portal_responses`` and ``run_outcomes``.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    steps, accounts = read_tables(spark, data_dir, "portal_steps", "accounts")
    publish_snapshot(
        portal.login_forms(steps, accounts), table_path(out_dir, "login_forms")
    )
    responses = portal.deduplicate_steps(
        steps.filter("step IN ('login', 'submit')")
    ).select(*portal.STEP_KEY_COLUMNS, "account_id", "started_at", "status", "body")
    append_new(
        responses, table_path(out_dir, "portal_responses"), portal.STEP_KEY_COLUMNS
    )
    return publish_snapshot(
        portal.classify_runs(steps), table_path(out_dir, "run_outcomes")
    )
