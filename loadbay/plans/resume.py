"""Resume an interrupted load without reloading completed tables or duplicating rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from loadbay.errors import InvalidRequestError
from loadbay.plans.load import load_table, run_load
from loadbay.plans.report import LoadedTable, LoadReport
from loadbay.plans.request import LoadRequest
from loadbay.storage import Storage, join_path
from loadbay.tables import TableSpec

# Options that determine the output. They must not change between attempts; all others may.
_IMMUTABLE_OPTIONS = (
    "input_prefix input_format input_suffix dialect infer_json doubles "
    "output_prefix output_format codec kind database iceberg_file_format"
).split()


class LoadJournal:
    """Tracks a load's progress across attempts, using small JSON files in a directory on durable storage."""

    def __init__(self, spark: SparkSession, location: str):
        self._storage = Storage(spark)
        self._location = location

    def begin_attempt(self, request: LoadRequest) -> int:
        """Record a new attempt for the request and return its 1-based number."""
        options = {name: repr(getattr(request, name)) for name in _IMMUTABLE_OPTIONS}
        attempt = 1
        while previous_options := self._read("attempts", str(attempt)):
            if changed_options := [
                name for name in options if options[name] != previous_options.get(name)
            ]:
                raise InvalidRequestError(
                    f"{self._location} belongs to a load with other {', '.join(changed_options)}"
                )
            attempt += 1
        self._write("attempts", str(attempt), options)
        return attempt

    def is_claimed(self, table: str) -> bool:
        """Return whether an attempt started writing the table, in which case this load owns the target's data."""
        return self._read("claimed", table) is not None

    def claim(self, table: str, attempt: int) -> None:
        self._write("claimed", table, {"attempt": attempt})

    def outcome(self, table: str) -> dict | None:
        """Return the table's ``attempt``, ``n_rows``, ``seconds`` and ``schema``, or None if it has not completed."""
        return self._read("finished", table)

    def finish(self, table: LoadedTable, attempt: int) -> None:
        metrics = {"attempt": attempt, "n_rows": table.n_rows, "seconds": table.seconds}
        self._write(
            "finished",
            table.name,
            {**metrics, "schema": table.target.schema.jsonValue()},
        )

    def _read(self, entry_type: str, name: str) -> dict | None:
        return self._storage.read_note(
            join_path(self._location, entry_type, f"{name}.json")
        )

    def _write(self, entry_type: str, name: str, entry: dict) -> None:
        self._storage.write_note(
            join_path(self._location, entry_type, f"{name}.json"), entry
        )


def load_resumably(
    spark: SparkSession, request: LoadRequest, journal_location: str
) -> LoadReport:
    """Run a load, or resume it if a previous attempt with the same journal failed.

    Completed tables are skipped and their files are untouched. Partially written tables are overwritten.
    Targets that this load has not claimed are still protected by the request's save mode.
    """
    if request.mode == "append":
        raise InvalidRequestError(
            "an append cannot be resumed; load_new_files appends every file exactly once"
        )
    journal = LoadJournal(spark, journal_location)
    attempt = journal.begin_attempt(request)

    def load_if_incomplete(table: TableSpec) -> LoadedTable:
        if outcome := journal.outcome(table.name):
            target = request.target(
                spark, table, StructType.fromJson(outcome["schema"])
            )
            return LoadedTable(
                table.name, target, outcome["n_rows"], outcome["seconds"]
            )
        if not request.target_exists(spark, table):
            journal.claim(table.name, attempt)
        mode = "overwrite" if journal.is_claimed(table.name) else request.mode
        loaded_table = load_table(spark, replace(request, mode=mode), table)
        journal.finish(loaded_table, attempt)
        return loaded_table

    return run_load(spark, request, load_if_incomplete)
