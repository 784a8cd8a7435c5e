"""Option files collected into a folder tree, one folder for each host.

``<root>/<host>/<drive>/<folders>/<file>`` holds the file that lies at
``<drive>:\\<folders>\\<file>`` on the host.  Spark lists and reads the tree, so it
may lie in any store that Spark reaches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_option_files(spark: SparkSession, root: str) -> DataFrame:
    """(``host``, ``source``, ``text``) of every ``.opt`` file below ``root``, with ``source`` as the path on the host.

    ``root`` is a full path without wildcards.  Files that lie directly in a
    host's folder have no drive and are left out.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.[oO][pP][tT]").load(root))
    # Spark may write the store's name before the folder in another way than ``root`` does
    folder = root.rstrip("/").split("://")[-1] + "/"
    below = F.substr("path", F.instr("path", folder) + len(folder))
    parts = F.split(below, "/")
    source = F.concat(parts[1], F.lit(":\\"), F.array_join(F.slice(parts, F.lit(3), F.greatest(F.size(parts) - 2, F.lit(0))), "\\"))
    return files.where(F.size(parts) > 2).select(parts[0].alias("host"), source.alias("source"),
                                                 F.col("content").cast("string").alias("text"))
