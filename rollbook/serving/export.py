"""Export search results to a single spreadsheet-compatible CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.errors import require_range
from rollbook.functions.csv_text import format_csv_line, format_header_line
from rollbook.functions.text import as_text
from rollbook.models.star import StarSchema
from rollbook.operators.leading import top_n_rows
from rollbook.serving.search import RESULT_ORDER, SearchFilters
from rollbook.session import force_evaluation
from rollbook.sources.named_files import write_files
from rollbook.sources.scratch import checkpoint

MAX_EXPORT_ROWS = 50_000
# Exported columns mapped to their CSV headers, in output order.
EXPORT_HEADERS = {
    "enterprise_name": "Enterprise Name",
    "state_name": "State",
    "district_name": "District",
    "pincode": "Pincode",
    "communication_address": "Address",
    "country": "Country",
    "sme_flag": "SME",
    "registration_date": "Registration Date",
}


def export_search(
    star: StarSchema, filters: SearchFilters, path: str, max_rows: int = MAX_EXPORT_ROWS
) -> DataFrame:
    """Write the first ``max_rows`` matches, sorted by name, to ``path`` and return those rows.

    The file is UTF-8 with a byte order mark. All values are strings and nulls become empty strings.
    """
    require_range("the number of exported rows", max_rows, 1, MAX_EXPORT_ROWS)
    matches_df = star.reusable(filters.matches(star, "enterprise_key", *EXPORT_HEADERS))
    string_columns = [as_text(column).alias(column) for column in EXPORT_HEADERS]
    ranked_df = top_n_rows(matches_df, RESULT_ORDER, max_rows, matches_df.count())
    export_df = checkpoint(
        ranked_df.select(F.expr("rank_no AS row_no"), *string_columns)
    )

    folder, _, filename = str(path).rpartition("/")
    header = F.lit(
        format_header_line(list(EXPORT_HEADERS.values()), byte_order_mark=True)
    )
    lines_df = export_df.select(
        "row_no", format_csv_line(*EXPORT_HEADERS).alias("text")
    ).union(export_df.sparkSession.range(0, 1, numPartitions=1).select("id", header))
    csv_df = (
        lines_df.coalesce(1)
        .sortWithinPartitions("row_no")
        .withColumn("path", F.lit(filename))
    )
    force_evaluation(write_files(csv_df, folder or "."))
    return export_df
