"""Write wide time-by-station CSV tables without pivoting to one Spark column per station."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazegrid.primitives.execution import prepare_lookup_table, materialize
from hazegrid.primitives.ordered import with_row_number

# Emit the timestamp, then each cell prefixed by one comma per column since the previous cell, then pad to full width.
_CSV_LINE_EXPR = r"""concat(
    translate(datetime, '\r\n', '  '),
    array_join(transform(cells, (cell, i) ->
        concat(repeat(',', cell.column_no - coalesce(get(cells, i - 1).column_no, -1)), cell.text)), ''),
    repeat(',', width - 1 - element_at(cells, -1).column_no))"""


def write_wide_csv(df: DataFrame, path: str, cells_per_file: int = 20_000_000) -> None:
    """Write (parameter, datetime, location_id, value) rows, unique on the first three, as one table per parameter.

    Each ``parameter=P`` partition has one column per station and one full-width line per timestamp, sorted by
    ``datetime``. Null and NaN values are written as empty cells. A table larger than about ``cells_per_file``
    cells is split across multiple files, ordered by file name, each with the same header.
    """
    station_ids = F.sort_array(F.collect_set("location_id")).alias("stations")
    headers = materialize(df.groupBy("parameter").agg(station_ids))
    lines_per_file = max(
        1, cells_per_file // (headers.agg(F.max(F.size("stations"))).first()[0] or 1)
    )

    layout = headers.selectExpr(
        "*",
        "size(stations) AS width",
        "posexplode(stations) AS (column_no, location_id)",
    )
    indexed = df.join(
        prepare_lookup_table(layout.drop("stations")), ["parameter", "location_id"]
    )
    cell = F.expr("struct(column_no, coalesce(string(nanvl(value, NULL)), '') AS text)")
    grouped = indexed.groupBy("parameter", "width", "datetime").agg(
        F.sort_array(F.collect_list(cell)).alias("cells")
    )
    lines = materialize(
        with_row_number(grouped, ["datetime"], ["parameter"]).selectExpr(
            "parameter",
            f"(position - 1) div {lines_per_file} AS part",
            "position",
            f"{_CSV_LINE_EXPR} AS line",
        )
    )
    first_lines = lines.filter(f"(position - 1) % {lines_per_file} = 0").join(
        headers, "parameter"
    )
    header_lines = first_lines.selectExpr(
        "parameter", "part", "0", "concat('datetime,', array_join(stations, ','))"
    )

    ordered = lines.union(header_lines).repartitionByRange("parameter", "part")
    ordered = ordered.sortWithinPartitions("parameter", "part", "position").select(
        "parameter", "line"
    )
    # The lines are already CSV-formatted, so use a separator they never contain. Files roll over at part boundaries.
    writer = ordered.write.options(
        sep="\x01",
        partitionOverwriteMode="static",
        maxRecordsPerFile=lines_per_file + 1,
    )
    writer.partitionBy("parameter").csv(path, mode="overwrite")
