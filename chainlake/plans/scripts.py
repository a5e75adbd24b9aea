"""Generate SQL scripts that bulk-load the export files into a warehouse.

Use these when the warehouse can read the lake's storage directly, so no rows are sent over a
database connection. Run the daily scripts in the order they were generated. Rerunning a script
overwrites the rows for its date.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.column_types import ENVELOPE, TEXT, build_tag_case_sql
from chainlake.functions.names import dataset_name, folder_key
from chainlake.functions.text import (
    fill_template,
    quote_name,
    quote_identifier,
    replace_chars,
    sql_literal,
)
from chainlake.operators.schemas import FIELD_KEY
from chainlake.plans.lake import Lake
from chainlake.plans.registry import update_registry
from chainlake.plans.warehouse import FILE_DATE_COLUMN
from chainlake.sources.definitions import DEFAULT_SCHEMA, REQUIRED, STATEMENT_START
from chainlake.storage import files
from chainlake.storage.dialects import DEFAULT_DIALECT, Dialect
from chainlake.storage.jdbc import SETTINGS
from chainlake.storage.scratch import ScratchDir

# Config key for the path that the warehouse uses to access the exports directory.
EXPORTS_SETTING = f"{SETTINGS}.exports"

_STAGING_TABLE = '"chainlake_staging"'


def _get_exported_columns(
    lake: Lake, days: Sequence[date], dialect: Dialect
) -> DataFrame:
    """Return the exported columns for ``days``, with the ``old_type`` set by earlier scripts.

    Each column uses its registry type, which is wide enough for the values of all dates so far.
    """
    join_keys = list(FIELD_KEY)
    is_target_day = F.col("file_date").isin(list(days))
    column_type = F.expr(
        build_tag_case_sql("tag", lambda dtype: sql_literal(dialect.type_of(dtype.sql)))
    )
    registry_columns = lake.registry.read().select(
        *join_keys, "column_name", "tag", column_type.alias("type")
    )
    exported_columns = (
        lake.daily_schemas.read(days)
        .drop("column_name", "tag")
        .join(registry_columns, join_keys)
    )
    history_window = Window.partitionBy(*join_keys).orderBy(is_target_day, "file_date")
    first_date = F.first("file_date").over(history_window.partitionBy("event_type"))
    return (
        exported_columns.unionByName(
            lake.scripted_columns.read().filter(~is_target_day),
            allowMissingColumns=True,
        )
        .withColumn("new_table", F.col("file_date") == first_date)
        .withColumn("old_type", F.lag("type").over(history_window))
        .filter(is_target_day)
        .join(_get_previous_script_types(lake, days), ["file_date", *join_keys], "left")
        .withColumn("old_type", F.coalesce("own_type", "old_type"))
    )


def _get_previous_script_types(lake: Lake, days: Sequence[date]) -> DataFrame:
    """Return the column types from each date's previous script, if any, as ``own_type``."""
    return lake.scripted_columns.read(days).withColumnRenamed("type", "own_type")


def _build_load_statements(schema_name: str, dialect: Dialect) -> Column:
    """Build the SQL that creates or alters a table to match ``columns`` and loads ``folder``.

    Files are copied into an all-text staging table, so no value can fail the copy or be rounded.
    """
    table = F.concat(
        F.lit(quote_name(schema_name, '"') + "."), quote_identifier(dataset_name())
    )
    staging_names = [f"c{index}" for index in range(len(ENVELOPE))]
    envelope_types = [dialect.type_of(column.lasting_sql) for column in ENVELOPE]
    text_type = dialect.type_of(TEXT.sql)

    def build_sql_list(
        envelope_sql: list[str], format_column: Callable[[Column], Column]
    ) -> Column:
        return F.concat_ws(
            ", ", F.lit(envelope_sql), F.transform("columns", format_column)
        )

    def build_alter_sql(column: Column) -> Column:
        template_args = {
            "table": table,
            "column": column["name"],
            "type": column["type"],
        }
        add_column_sql = fill_template(dialect.add_missing_column, **template_args)
        alter_type_sql = fill_template(
            "; ".join(dialect.retype_column), **template_args
        )
        is_missing = column["old_type"].isNull() & ~F.col("is_created")
        return F.when(is_missing, add_column_sql).when(
            column["old_type"] != column["type"], alter_type_sql
        )

    template_args = {
        "table": table,
        "day": F.concat(F.lit("cast('"), "file_date", F.lit("' as DATE)")),
        "folder": replace_chars("folder", "'", "''"),
        "staged": build_sql_list(
            [f"{name} {text_type}" for name in staging_names], lambda c: c["staged"]
        ),
        "names": build_sql_list([f'"{c.name}"' for c in ENVELOPE], lambda c: c["name"]),
        "definitions": build_sql_list(
            [
                f'"{c.name}" {sql_type}{REQUIRED * c.required}'
                for c, sql_type in zip(ENVELOPE, envelope_types)
            ],
            lambda c: F.concat_ws(" ", c["name"], c["type"]),
        ),
        "values": build_sql_list(
            [
                f"cast({name} as {sql_type})"
                for name, sql_type in zip(staging_names, envelope_types)
            ],
            lambda c: c["value"],
        ),
    }
    file_date = f'"{FILE_DATE_COLUMN}"'
    create_template = (
        f"{STATEMENT_START}{{table}} ({{definitions}}, {file_date} DATE{REQUIRED})"
    )
    load_templates = (
        f"create temporary table {_STAGING_TABLE} ({{staged}})",
        dialect.copy.replace("{table}", _STAGING_TABLE),
        "begin",
        f"delete from {{table}} where {file_date} = {{day}}",
        f"insert into {{table}} ({{names}}, {file_date}) "
        f"select {{values}}, {{day}} from {_STAGING_TABLE}",
        "commit",
        f"drop table {_STAGING_TABLE};",
    )
    return F.concat_ws(
        "; ",
        fill_template(create_template, **template_args),
        F.transform("columns", build_alter_sql),
        fill_template("; ".join(load_templates), **template_args),
    )


def _build_column_spec(dialect: Dialect) -> Column:
    """Build a struct of a column's name, types, ``staged`` DDL and checked cast (``value``)."""
    staging_name = F.concat(F.lit("c"), F.col("ordinal") + len(ENVELOPE))
    cast_template = F.expr(
        build_tag_case_sql(
            "tag", lambda dtype: sql_literal(dialect.checked_cast("{cell}", dtype))
        )
    )
    return F.struct(
        "ordinal",
        quote_identifier("column_name").alias("name"),
        "type",
        "old_type",
        F.concat_ws(" ", staging_name, F.lit(dialect.type_of(TEXT.sql))).alias(
            "staged"
        ),
        F.replace(cast_template, F.lit("{cell}"), staging_name).alias("value"),
    )


def write_load_scripts(
    lake: Lake,
    days: Sequence[date],
    location: str | None = None,
    schema_name: str = DEFAULT_SCHEMA,
    dialect: Dialect = DEFAULT_DIALECT,
) -> None:
    """Overwrite the load scripts for ``days``, whose exports and table definitions must exist.

    A script has one line per table, which creates or alters it and then overwrites the date's rows.
    Lines are independent and can run in parallel in separate sessions. As in the lake's own tables,
    values that do not fit the column type become null. ``location`` is the warehouse's path to the
    exports directory; it defaults to ``EXPORTS_SETTING``, falling back to the lake's exports path.
    """
    spark, exports = lake.spark, lake.exports
    update_registry(lake, lake.daily_schemas.read(days), max(days, default=None))
    root = (
        location
        or spark.conf.get(EXPORTS_SETTING, None)
        or files.qualify_path(spark, exports.path)
    )
    partition_path = fill_template(
        f"{{root}}/{exports.day_column}={{day}}/{exports.split_by}={{key}}",
        root=F.lit(root.removeprefix("file:").rstrip("/")),
        day=F.col("file_date"),
        key=folder_key("table_name"),
    )
    with ScratchDir(spark) as scratch:
        columns = scratch.hold(_get_exported_columns(lake, days, dialect))
        lines = (
            columns.groupBy("file_date", "table_name")
            .agg(
                F.sort_array(F.collect_list(_build_column_spec(dialect))).alias(
                    "columns"
                ),
                F.bool_and(F.col("new_table") & F.col("old_type").isNull()).alias(
                    "is_created"
                ),
            )
            .withColumn("folder", partition_path)
            .withColumn("line", _build_load_statements(schema_name, dialect))
        )
        lake.load_scripts.replace(lines, days)
        lake.scripted_columns.replace(columns, days)
