"""Ad hoc, read-only SQL over the model tables for administrators."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillwork.errors import StatementNotAllowedError
from tillwork.operators.console import SqlConsole
from tillwork.runtime import create_local_df
from tillwork.sources.dataset import open_tables

log = logging.getLogger(__name__)

# Default statements for `adhoc_sql`. They demonstrate that queries work, that writes are
# rejected even when preceded by a CTE, and that the tables are intact afterwards.
ACCESS_CHECK_STATEMENTS = (
    "SELECT customer_id FROM member WHERE point>=1000",
    " with t as (select sale_id from sale_detail group by sale_id having sum(quantity)>10) "
    "select distinct store_id, customer_id from sale join t using (sale_id);",
    "DELETE FROM sale",
    "WITH t AS (SELECT * FROM sale) INSERT INTO sale SELECT * FROM t",
    "SELECT no_such_column FROM sale",
    "DROP VIEW sale",
    "SELECT * FROM sale",
    "SELECT DISTINCT barcode_number FROM purchase_order_detail",
)


def open_console(spark: SparkSession, source: str) -> SqlConsole:
    """Open a SQL console in a separate session, so that its views don't shadow the caller's."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value and spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return SqlConsole(open_tables(session, source))


def run_query(spark: SparkSession, source: str, *, statement: str) -> DataFrame:
    """Run one read-only query, `SHOW TABLES` or `DESCRIBE <table>` statement, and return its result."""
    return open_console(spark, source).run(statement)


def adhoc_sql(
    spark: SparkSession,
    source: str,
    *,
    statements: Sequence[str] = ACCESS_CHECK_STATEMENTS
) -> DataFrame:
    """Run statements in order, and report each one's status: `ok` (with its row_count), `refused` or `error`."""
    console = open_console(spark, source)
    results = []
    for statement_no, statement in enumerate(statements, start=1):
        try:
            results.append(
                (statement_no, "ok", _evaluate_and_count(console.run(statement)))
            )
        except StatementNotAllowedError as error:
            log.warning("statement %d: %s", statement_no, error)
            results.append((statement_no, "refused", None))
        except (PySparkException, Py4JJavaError) as error:
            reason = (
                error.getCondition()
                if isinstance(error, PySparkException)
                else error.java_exception.getMessage()
            )
            log.warning("statement %d failed: %s", statement_no, reason)
            results.append((statement_no, "error", None))
    return create_local_df(
        spark, results, "statement_no bigint, status string, row_count bigint"
    )


def _evaluate_and_count(df: DataFrame) -> int:
    """Count rows while evaluating every column. A plain count would prune the columns and hide their errors."""
    return df.selectExpr("count(*)", "max(length(STRING(struct(*))))").first()[0]
