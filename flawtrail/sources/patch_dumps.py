"""Reader for text dumps of ``git log --patch``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawtrail.sources.files import position_in_file, source_path

# The marker at the start of every dump entry, and the ``git log --format`` value that produces the entry header.
ENTRY_MARKER = "PEALENS|"
LOG_FORMAT = ENTRY_MARKER + '%H,%cn,%aI,%cI,"%s"'


def read_patch_dumps(spark: SparkSession, path: str) -> DataFrame:
    """Read dump files, one per repository, into a ``patch_logs`` table with one page per entry.

    ``repo_path`` is the file path without its ``.log`` or ``.txt`` extension. Spark splits a file at every line that
    starts with the entry marker, so a dump of any size is read in parallel.
    """
    entry = F.col("value")
    return spark.read.text(path, lineSep="\n" + ENTRY_MARKER).select(
        F.regexp_replace(source_path(), r"(\.log|\.txt)?(\.gz)?\z", "").alias(
            "repo_path"
        ),
        position_in_file().alias("page_no"),
        F.when(entry.startswith(ENTRY_MARKER), entry)
        .otherwise(F.concat(F.lit(ENTRY_MARKER), entry))
        .alias("log_text"),
    )
