"""The input tables of a run, and the standard views of them that most jobs start from."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from careroster import filesystem
from careroster.functions.text import is_not_blank
from careroster.layouts import PATIENT, table_column
from careroster.operators.codes import explode_codes
from careroster.operators.frames import earliest_per_key, union_all
from careroster.operators.programs import (
    CodeLists,
    resolve_device_rules,
    with_earliest_rule,
)
from careroster.operators.schema import conform_headers, ensure_columns
from careroster.profiles import PROFILES, Profile, roster_columns
from careroster.sources.deliveries import DELIVERIES_TABLE, read_delivery_folder
from careroster.sources.extracts import read_extract
from careroster.workspace import run_concurrently

# Tables by name: an `InputFolder`, or a dict of DataFrames from any other source.
Tables = Mapping[str, DataFrame]

# A job's input: the path of an input folder, or the tables themselves.
Source = str | PathLike | Tables

_POSITION_COLUMN = "_load_position"
_COLUMN_TYPES = {
    "row_id": "bigint",
    "loaded_at": "timestamp_ntz",
    "noted_at": "timestamp_ntz",
}


class InputFolder(Tables):
    """The tables in a folder. Each is a file or folder named `<table>.parquet` or `<table>.csv`.

    A CSV table gets its column names from its header and its `row_id` from its record order.
    Deliveries may also be stored as individual files in a `csv_files` folder.
    """

    def __init__(self, spark: SparkSession, path: str | PathLike):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        paths = filesystem.glob(self.spark, f"{self.path}/*.{{parquet,csv}}")
        return iter(
            dict.fromkeys(path.rsplit("/", 1)[1].rsplit(".", 1)[0] for path in paths)
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def has_loose_files(self) -> bool:
        """Return whether deliveries are stored as individual files rather than as a table."""
        return filesystem.exists(self.spark, f"{self.path}/{DELIVERIES_TABLE}")

    def _open(self, name: str) -> DataFrame:
        stem = f"{self.path}/{name}"
        if name == DELIVERIES_TABLE and self.has_loose_files():
            return read_delivery_folder(self.spark, stem)
        if filesystem.exists(self.spark, f"{stem}.parquet"):
            return self.spark.read.parquet(f"{stem}.parquet")
        if filesystem.exists(self.spark, f"{stem}.csv"):
            return _conform_extract(
                name, read_extract(self.spark, f"{stem}.csv", position=_POSITION_COLUMN)
            )
        raise KeyError(f"{self.path} has no table {name}")


def _conform_extract(name: str, extract: DataFrame) -> DataFrame:
    """Rename and cast a CSV extract's columns to match the schema of a loaded table."""
    is_ordered = name.startswith("roster_") or name in ("device_rules", "providers")
    if is_ordered and "row_id" not in extract.columns:
        extract = extract.withColumnRenamed(_POSITION_COLUMN, "row_id")
    extract = extract.drop(_POSITION_COLUMN)
    renamed_df = extract.toDF(*map(table_column, extract.columns))
    columns_to_cast = [
        column for column in renamed_df.columns if column in _COLUMN_TYPES
    ]
    return renamed_df.withColumns(
        {column: col(column).cast(_COLUMN_TYPES[column]) for column in columns_to_cast}
    )


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Resolve a job's source to a mapping of tables by name."""
    return source if isinstance(source, Mapping) else InputFolder(spark, source)


def open_concurrently(tables: Tables, names: Iterable[str]) -> None:
    """Open several tables of an input folder concurrently, since file listing is slow."""
    if isinstance(tables, InputFolder):
        run_concurrently(tables.spark, tables.get, set(names))


def filter_by_facilities(df: DataFrame, profiles: Iterable[Profile]) -> DataFrame:
    """Filter a shared table to the rows of the given facilities."""
    return df.where(col("facility").isin([profile.name for profile in profiles]))


def by_facility(
    profiles: Iterable[Profile], build_expr: Callable[[Profile], Column]
) -> Column:
    """Return a column that evaluates `build_expr` for the profile of each row's facility."""
    facility = col("facility")
    return coalesce(
        *(when(facility == profile.name, build_expr(profile)) for profile in profiles)
    )


def filter_valid_mrns(df: DataFrame) -> DataFrame:
    """Keep rows whose medical record number (MRN) is not null, empty or all spaces."""
    return df.where(is_not_blank("mrn"))


def roster(tables: Tables, profile: Profile) -> DataFrame:
    """Return one facility's roster with standardized column names."""
    return conform_headers(tables[profile.roster_table], profile.renames)


def rosters(tables: Tables, profiles: Iterable[Profile] = PROFILES) -> DataFrame:
    """Union the rosters, adding a `facility` column and filling missing columns with null."""
    profiles = list(profiles)
    open_concurrently(tables, (profile.roster_table for profile in profiles))
    combined_df = union_all(
        roster(tables, profile).withColumn("facility", lit(profile.name))
        for profile in profiles
    )
    return ensure_columns(combined_df, roster_columns(profiles))


def patient_rows(tables: Tables, profiles: Iterable[Profile] = PROFILES) -> DataFrame:
    """Return the roster rows that have a valid MRN."""
    return filter_valid_mrns(rosters(tables, profiles))


def first_rows(
    tables: Tables, profiles: Iterable[Profile], columns: Iterable[str]
) -> DataFrame:
    """Return the given columns from each patient's earliest roster row."""
    df = patient_rows(tables, profiles).select(*PATIENT, "row_id", *columns)
    return earliest_per_key(df, PATIENT)


def patient_codes(tables: Tables) -> DataFrame:
    """Explode patients' diagnosis entries into one row per code, keeping duplicates."""
    return explode_codes(filter_valid_mrns(tables["patient_diagnoses"]))


def get_ccm_codes(tables: Tables) -> DataFrame:
    """Return the distinct chronic care management (CCM) codes as a `code` column."""
    return (
        tables["ccm_codes"].select(col("diagnoses").alias("code")).dropna().distinct()
    )


def get_rpm_codes(tables: Tables) -> DataFrame:
    """Return the distinct `facility` and `code` pairs for remote patient monitoring (RPM)."""
    codes = tables["rpm_codes"].select("facility", col("diagnoses").alias("code"))
    return codes.dropna().distinct()


def code_lists(tables: Tables) -> CodeLists:
    """Return the CCM and RPM code lists."""
    return CodeLists(get_ccm_codes(tables), get_rpm_codes(tables))


def load_code_lists_with_rules(
    tables: Tables, profiles: Iterable[Profile] = ()
) -> CodeLists:
    """Return the CCM and RPM code lists, with device rules resolved for the given profiles."""
    data_point_facilities = [
        profile.name for profile in profiles if profile.rules_name_data_point
    ]
    rules = resolve_device_rules(tables["device_rules"], data_point_facilities)
    return CodeLists(
        get_ccm_codes(tables), with_earliest_rule(get_rpm_codes(tables), rules)
    )
