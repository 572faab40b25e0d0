"""Format and parse confusion matrices, stored in documents as lines of space-separated numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, forall, size, split, transform, trim, when

from pairgauge.functions.log_text import UNSIGNED_NUMBER


def format_matrix(matrix: Column) -> Column:
    """Format a nested array of counts as text, one line per row."""
    lines = transform(matrix, lambda row: array_join(row.cast("array<string>"), " "))
    return array_join(lines, "\n")


def parse_matrix(text: Column) -> Column:
    """Parse each non-blank line into an array of counts. Invalid tokens become null."""

    def parse_count(token: Column) -> Column:
        return when(token.rlike(rf"\A\+?{UNSIGNED_NUMBER}\z"), token.try_cast("double"))

    lines = F.filter(split(text, "\n"), lambda line: trim(line) != "")
    return transform(
        lines, lambda line: transform(split(trim(line), " +"), parse_count)
    )


def is_square(matrix: Column) -> Column:
    """Check whether a parsed matrix is square and has a finite count in every cell."""

    def is_valid_row(row: Column) -> Column:
        all_finite = forall(row, lambda cell: cell.isNotNull() & (cell < math.inf))
        return all_finite & (size(row) == size(matrix))

    return forall(matrix, is_valid_row)
