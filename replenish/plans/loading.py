"""Load sellers' sales files into one typed table."""

from pyspark.sql import DataFrame

from replenish.operators import seller_files
from replenish.scaling import cached
from replenish.sources.folders import write_parquet


def quarantine_lines(validated: DataFrame, out_dir: str) -> DataFrame:
    """Write the lines that ``seller_files.validate_lines`` rejected to ``rejected_lines.parquet``."""
    return write_parquet(
        seller_files.get_rejected_lines(validated), f"{out_dir}/rejected_lines.parquet"
    )


def load_seller_files(
    lines: DataFrame, out_dir: str, strict: bool = False
) -> DataFrame:
    """Write the ``sales`` table from the files' ``lines``, quarantining invalid lines.

    With ``strict``, a malformed date fails the load and leaves any existing ``sales`` table intact:
    a seller who writes dates day-first may also have sent wrong dates that happen to parse.
    """
    with cached(seller_files.validate_lines(lines)) as validated:
        rejected = quarantine_lines(validated, out_dir)
        if strict:
            bad_line = (
                rejected.filter("reason = 'bad_date'")
                .orderBy("file_name", "line_no")
                .first()
            )
            if bad_line:
                raise ValueError(
                    f"malformed date in {bad_line.file_name}, line {bad_line.line_no}"
                )
        sales = seller_files.deduplicate_sales(seller_files.get_valid_lines(validated))
        return write_parquet(sales, f"{out_dir}/sales.parquet")
