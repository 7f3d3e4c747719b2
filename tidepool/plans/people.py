"""Jobs on the people table: row changes as table versions, time travel, restore,
history, physical detail, compaction, clustering, expiry, and catalog tables.

The standard change sequence on a versioned copy of people is:

0. write people; 1. gender 'F' becomes 'Female'; 2. 'M' becomes 'Male';
3. delete people born before 1955; 4. delete people born before 1960.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.tables import catalog
from tidepool.tables.versioned import RetentionGuardError, VersionedTable
from tidepool.workspace import job_dir, read_table

PEOPLE_COLUMNS = ["id", "firstName", "middleName", "lastName", "gender", "birthDate", "ssn", "salary"]

#: Gender codes and the words that replace them, in update order.
GENDER_WORDS = [("F", "Female"), ("M", "Male")]

#: Birth-date cut-offs of the two deletes, as UTC instants.
BIRTH_CUTOFFS = [dt.datetime(1955, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(1960, 1, 1, tzinfo=dt.timezone.utc)]


def people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people").select(*PEOPLE_COLUMNS)


def spell_out_gender(table: VersionedTable) -> None:
    """Two updates, one per gender code; other values ('f', 'Male', null) stay."""
    for code, word in GENDER_WORDS:
        table.update(F.col("gender") == code, {"gender": F.lit(word)})


def delete_born_before(table: VersionedTable, cutoffs=BIRTH_CUTOFFS) -> None:
    """One delete per cut-off; a null birthDate makes the predicate null and the row stays."""
    for cutoff in cutoffs:
        table.delete(F.col("birthDate") < F.lit(cutoff))


def change_sequence(spark: SparkSession, data_dir: str, name: str) -> VersionedTable:
    """A new versioned copy of people with versions 0 to 4 of the standard sequence."""
    table = VersionedTable.create(spark, job_dir(spark, name), people(spark, data_dir))
    spell_out_gender(table)
    delete_born_before(table)
    return table


def people_gender_update(spark: SparkSession, data_dir: str) -> DataFrame:
    table = VersionedTable.create(spark, job_dir(spark, "people_gender_update"), people(spark, data_dir))
    spell_out_gender(table)
    return table.read()


def people_birthdate_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    table = VersionedTable.create(spark, job_dir(spark, "people_birthdate_delete"), people(spark, data_dir))
    delete_born_before(table)
    return table.read()


def people_salary_raise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary + 1000 for first names starting with 'A' (code-point prefix)."""
    table = VersionedTable.create(spark, job_dir(spark, "people_salary_raise"), people(spark, data_dir))
    table.update(F.col("firstName").startswith("A"), {"salary": F.col("salary") + 1000})
    return table.read()


def people_version_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version 0 read back after the whole change sequence."""
    return change_sequence(spark, data_dir, "people_version_travel").read(0)


def delete_all_and_restore(table: VersionedTable, restore_to: int = 2) -> None:
    """Version 5 empties the table; version 6 restores ``restore_to``."""
    table.delete_all()
    table.restore(restore_to)


def people_version_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    table = change_sequence(spark, data_dir, "people_version_restore")
    delete_all_and_restore(table)
    return table.read()


def people_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per write, versions 0 to 6, with operation and row count."""
    table = change_sequence(spark, data_dir, "people_history")
    delete_all_and_restore(table)
    return table.history().select("version", "operation", "num_rows", "timestamp")


def people_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old and new values of every row that versions 1 to 4 updated or deleted."""
    return change_sequence(spark, data_dir, "people_change_feed").row_changes(["id"], 1, 4)


def people_table_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_sequence(spark, data_dir, "people_table_detail").detail()


def people_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    table = change_sequence(spark, data_dir, "people_compact")
    table.compact()
    return table.read()


def people_cluster_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    table = change_sequence(spark, data_dir, "people_cluster_gender")
    table.cluster("gender")
    return table.read()


def people_read_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version, found from the folder path alone."""
    path = change_sequence(spark, data_dir, "people_read_by_path").path
    return VersionedTable(spark, path).read()


def people_vacuum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire with the default retention (nothing goes), try zero retention with the
    guard on (refused), then with the guard off; report which versions still read."""
    table = change_sequence(spark, data_dir, "people_vacuum")
    table.vacuum()
    try:
        table.vacuum(0)
        raise AssertionError("zero retention passed the retention guard")
    except RetentionGuardError:
        pass
    table.vacuum(0, enforce_retention=False)
    current = table.current_version()
    rows = [(v, table.readable(v)) for v in range(current + 1)]
    return spark.createDataFrame(rows, "version bigint, readable boolean")


def people_table_declare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declare the commented table at a folder, re-declare, replace, append, overwrite."""
    root = job_dir(spark, "people_table_declare")
    db = catalog.create_schema(spark, "people_declare", f"{root}/schema")
    name = f"{db}.people"
    declaration = catalog.TableDeclaration(
        name=name,
        columns=[
            ("id", "BIGINT", None),
            ("firstName", "STRING", None),
            ("middleName", "STRING", None),
            ("lastName", "STRING", "surname"),
            ("gender", "STRING", None),
            ("birthDate", "TIMESTAMP", None),
            ("ssn", "STRING", None),
            ("salary", "INT", None),
        ],
        properties={"description": "table with people data"},
        location=f"{root}/people",
    )
    rows = people(spark, data_dir)
    catalog.declare_table(spark, declaration)
    catalog.declare_table(spark, declaration)
    catalog.declare_table(spark, declaration, replace=True)
    rows.write.mode("append").saveAsTable(name)
    rows.write.insertInto(name, overwrite=True)
    return spark.table(name)


def managed_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Managed and external copies in a schema with its own folder, then both dropped.

    Returns the rows still readable from the external folder after the drop.
    """
    root = job_dir(spark, "managed_external_tables")
    outcome = catalog.managed_and_external_copies(
        spark, people(spark, data_dir), schema_location=f"{root}/schema", external_location=f"{root}/external"
    )
    if outcome["managed_files_left"] or not outcome["external_files_left"]:
        raise AssertionError(f"unexpected files after drop: {outcome}")
    return spark.read.parquet(f"{root}/external")


# Reference SQL (DuckDB) for the tests.

PEOPLE_SQL = "SELECT id, firstName, middleName, lastName, gender, birthDate, ssn, salary FROM people"

_GENDER_SQL = "CASE WHEN gender = 'F' THEN 'Female' WHEN gender = 'M' THEN 'Male' ELSE gender END"
_KEEP_1960_SQL = "NOT coalesce(birthDate < TIMESTAMPTZ '1960-01-01 00:00:00+00', false)"

PEOPLE_GENDER_UPDATE_SQL = (
    f"SELECT id, firstName, middleName, lastName, {_GENDER_SQL} AS gender, birthDate, ssn, salary FROM people"
)
PEOPLE_BIRTHDATE_DELETE_SQL = f"{PEOPLE_SQL} WHERE {_KEEP_1960_SQL}"
PEOPLE_SALARY_RAISE_SQL = (
    "SELECT id, firstName, middleName, lastName, gender, birthDate, ssn, "
    "CASE WHEN starts_with(firstName, 'A') THEN salary + 1000 ELSE salary END AS salary FROM people"
)
PEOPLE_AFTER_SEQUENCE_SQL = f"{PEOPLE_GENDER_UPDATE_SQL} WHERE {_KEEP_1960_SQL}"
PEOPLE_VERSION_RESTORE_SQL = PEOPLE_GENDER_UPDATE_SQL

_BORN = "birthDate < TIMESTAMPTZ '{}-01-01 00:00:00+00'"
_VALUES = "id, firstName, middleName, lastName, {} AS gender, birthDate, ssn, salary FROM people WHERE"
PEOPLE_CHANGE_FEED_SQL = " UNION ALL ".join(
    [f"SELECT {v}::BIGINT AS version, 'update_{side}image' AS change, {_VALUES.format(repr(value))} gender = '{code}'"
     for v, (code, word) in enumerate(GENDER_WORDS, 1) for side, value in (("pre", code), ("post", word))]
    + [f"SELECT {v}::BIGINT AS version, 'delete' AS change, {_VALUES.format(_GENDER_SQL)} {_BORN.format(year)}{rest}"
       for v, year, rest in ((3, 1955, ""), (4, 1960, f" AND NOT {_BORN.format(1955)}"))])
