"""Coarser grains of the mart: one row per company, or per company and year.

These windows reuse the mart's partitioning and sort order, so they add no shuffle. A company has
at most one mart row per day of the reporting period, regardless of skew in the raw data.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lead, when, year

from bilanlake.schemas import CLOSING_DATE, SIREN, YEAR


def company_window() -> WindowSpec:
    """Return a window partitioned by company and ordered by closing date."""
    return Window.partitionBy(SIREN).orderBy(CLOSING_DATE)


def with_year(statements: DataFrame) -> DataFrame:
    """Add the calendar year of the closing date."""
    return statements.withColumn(YEAR, year(CLOSING_DATE))


def get_latest_per_company(statements: DataFrame) -> DataFrame:
    """Return the latest statement for each company."""
    next_closing_date = lead(CLOSING_DATE).over(company_window())
    return (
        statements.withColumn("_following", next_closing_date)
        .filter("_following IS NULL")
        .drop("_following")
    )


def get_latest_per_company_year(statements: DataFrame) -> DataFrame:
    """Return the latest statement for each company and calendar year, adding the year column."""
    next_closing_date = lead(CLOSING_DATE).over(company_window())
    return (
        with_year(statements)
        .withColumn("_following", next_closing_date)
        .filter(f"NOT year(_following) <=> {YEAR}")
        .drop("_following")
    )


def with_next_year_value(
    company_years: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Add the company's ``input_col`` value for the next calendar year, or null if missing."""
    window = company_window()
    has_next_year = lead(YEAR).over(window) == col(YEAR) + 1
    return company_years.withColumn(
        output_col, when(has_next_year, lead(input_col).over(window))
    )
