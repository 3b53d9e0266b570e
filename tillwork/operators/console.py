"""Read-only Spark SQL over the model tables."""

import re

from pyspark.errors import ParseException
from pyspark.sql import DataFrame

from tillwork.errors import StatementNotAllowedError
from tillwork.functions.text import WHITE_SPACE
from tillwork.model import MODEL
from tillwork.runtime import create_local_df
from tillwork.sources.sqlite import stored_name
from tillwork.tables import Tables

_LIST_TABLES = re.compile(r"show\s+tables", re.IGNORECASE)
_DESCRIBE_TABLE = re.compile(r"desc(?:ribe)?\s+(?:table\s+)?\w+", re.IGNORECASE)

_QUOTED_OR_COMMENT = re.compile(
    r"""('(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`)|--[^\r\n]*|/\*.*?\*/""", re.DOTALL
)

# A single unparsable statement matching this pattern is treated as a malformed query, not a disallowed statement.
_QUERY_LIKE_STATEMENT = re.compile(
    r"[\s(]*(?:select|table|values|(?!.*\b(?:insert|update|delete|merge)\b)(?:with|from))\b[^;]*",
    re.IGNORECASE | re.DOTALL,
)

# Plan nodes that let a query run an external program or a JVM method, and therefore modify data.
_UNSAFE_PLAN_NODES = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|CallMethodViaReflection|TryReflect)"'
)


class SqlConsole:
    """Registers the model tables as temporary views in their session and runs read-only queries.

    Each table is also registered under its name in the shop application's databases, such as SaleDetail.
    """

    def __init__(self, tables: Tables):
        self._spark = tables.spark
        for table_name in MODEL:
            for view_name in {table_name, stored_name(table_name).lower()}:
                tables[table_name].createOrReplaceTempView(view_name)

    def run(self, statement: str, args: dict | list | None = None) -> DataFrame:
        """Run a query, `SHOW TABLES` or `DESCRIBE <table>` and return the result.

        `args` binds the query's `:name` or `?` parameter markers. Any other statement raises
        `StatementNotAllowedError` before it has any effect. An invalid query raises Spark's own error.
        """
        masked = _mask_quotes_and_comments(statement).rstrip(WHITE_SPACE + ";")
        sql_text = statement[
            len(masked) - len(masked.lstrip(WHITE_SPACE + ";")) : len(masked)
        ]
        if _LIST_TABLES.fullmatch(sql_text):
            return create_local_df(
                self._spark, [(name,) for name in MODEL], "table_name string"
            )
        if _DESCRIBE_TABLE.fullmatch(sql_text):
            return self._spark.sql(sql_text)
        self._require_query(sql_text)
        result = self._spark.sql(sql_text, args)
        if _UNSAFE_PLAN_NODES.search(result._jdf.queryExecution().analyzed().toJSON()):
            raise StatementNotAllowedError("queries may not run scripts or JVM methods")
        return result

    def _require_query(self, sql_text: str) -> None:
        """Validate with Spark's parser directly, since `spark.sql` would eagerly execute a `WITH ... INSERT`."""
        parser = self._spark._jsparkSession.sessionState().sqlParser()
        try:
            parser.parseQuery(sql_text)
        except ParseException as error:
            if _QUERY_LIKE_STATEMENT.fullmatch(_mask_quotes_and_comments(sql_text)):
                raise
            raise StatementNotAllowedError(
                f"only read-only queries are allowed: {sql_text}"
            ) from error


def _mask_quotes_and_comments(statement: str) -> str:
    """Blank out comments and mask quoted text, preserving the statement's length."""
    return _QUOTED_OR_COMMENT.sub(
        lambda match: ("?" if match[1] else " ") * len(match[0]), statement
    )
