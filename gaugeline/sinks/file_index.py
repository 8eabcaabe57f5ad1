"""A persistent index of solver file periods and line counts, so that validations can skip unchanged files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from gaugeline.operators.membership import KeyFilter
from gaugeline.operators.solver_files import file_profiles, parse_line_times
from gaugeline.session import materialize
from gaugeline.sinks.store import Store


def compute_file_stamps(lines: DataFrame) -> DataFrame:
    """Compute each solver file's ``stamp``: a hash of the paths, sizes and mtimes of the part files with its lines."""
    part_file_hash = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    part_files = lines.select("file_path", part_file_hash.alias("holder")).distinct()
    return part_files.groupBy("file_path").agg(bit_xor("holder").alias("stamp"))


class FileIndex:
    """A cache of solver ``file_profiles``, each stored with the file's stamp at the time it was parsed.

    Stamps are derived from storage metadata rather than content, so change detection reads only the paths.
    Inserting, updating or deleting any line changes its file's stamp.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = Store(spark, root, ["file_path"])

    def profiles(self, lines: DataFrame) -> DataFrame:
        """Return the file profiles for a file-backed ``lines`` table, parsing only files with a new stamp."""
        stale_files = stamps = materialize(compute_file_stamps(lines), "stamps")
        if not self.store.is_empty:
            stale_files = materialize(
                stamps.join(self.store.units(), ["file_path", "stamp"], "left_anti"),
                "outdated",
            )
        if (stale_count := stale_files.count()) or self.store.is_empty:
            candidate_lines = lines.filter(
                KeyFilter.of(stale_files.select("file_path"), stale_count).may_hold(
                    "file_path"
                )
            )
            profiles = file_profiles(parse_line_times(candidate_lines)).join(
                stale_files, "file_path", "left_semi"
            )
            self.store.replace(stale_files, profiles=profiles)
        return self.store.read("profiles").join(stamps, "file_path", "left_semi")
