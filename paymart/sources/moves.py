"""Moving finished files into place through Hadoop's file system API.

Rows join a table by :func:`append_once` and take the place of files in it by
:func:`replace_files`. Both write everything first and then only rename files, and both
can be finished after an interruption: :func:`finish_loads` does so. Unfinished work lies in
a folder of its own, so looking for it costs the same after any number of loads.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from paymart.sources.tables import WHOLE_FOLDER, table_path, write_rows
from paymart.specs import TableSpec

# Files renamed, or folders listed, at the same time.
MOVERS = 32


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def is_written(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write to ``folder`` finished (its success marker exists)."""
    fs, _ = _file_system(spark, folder)
    return fs.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS"))


def _files_below(spark: SparkSession, folder: str) -> list[tuple[str, str, int]]:
    """(path below ``folder``, file name, bytes) of every file in it, at any depth.

    Folders of one level are listed side by side. Hadoop's own recursive listing also asks for
    the owner of every file, which takes a process for each on a local disk.
    """
    fs, top = _file_system(spark, folder)
    found, level = [], [("", top)] if fs.exists(top) else []
    with ThreadPoolExecutor(MOVERS) as listers:
        while level:
            listed = list(listers.map(lambda place: fs.listStatus(place[1]), level))
            entries = [(below, status, status.getPath()) for (below, _), statuses in zip(level, listed) for status in statuses]
            found += [(below, path.getName(), status.getLen()) for below, status, path in entries if not status.isDirectory()]
            level = [(f"{below}/{path.getName()}".strip("/"), path) for below, status, path in entries if status.isDirectory()]
    return found


def data_files(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(path below ``folder``, file name) of the data files that a Spark write left there."""
    return [(below, name) for below, name, _ in _files_below(spark, folder) if name.startswith("part-")]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename one file; a file that has the target's name already is replaced."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, to = _file_system(spark, target)
    fs.mkdirs(to.getParent())
    if not fs.exists(to) and fs.rename(hadoop.Path(source), to):
        return
    # Replacing a file in one step takes the slower interface.
    how = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    how[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(hadoop.Path(source)), fs.makeQualified(to), how)


def move_all(spark: SparkSession, moves: list[tuple[str, str]]) -> None:
    """Rename many files, ``MOVERS`` at a time."""
    with ThreadPoolExecutor(MOVERS) as movers:
        list(movers.map(lambda names: move(spark, *names), moves))


def _close(spark: SparkSession, folder: str, name: str) -> None:
    """Take a finished piece of work off the open ones."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, done = _file_system(spark, f"{folder}/done")
    fs.mkdirs(done)
    fs.rename(hadoop.Path(f"{folder}/open/{name}"), hadoop.Path(f"{folder}/done/{name}"))


def _loads(root: str, spec: TableSpec) -> str:
    return f"{root.rstrip('/')}/_loads/{spec.name}"


def append_once(df: DataFrame, root: str, spec: TableSpec, load: str, laid_out: bool = False) -> None:
    """Append rows to a table so that repeating the call adds nothing.

    The rows are written once under the load's own folder, then each file moves into the
    table under a name fixed by the load. A repeat after a failure moves only what is
    left, and never writes different rows under the same load. ``laid_out`` is for rows read
    from folders by partition value.
    """
    spark = df.sparkSession
    if is_marked(spark, f"{_loads(root, spec)}/done/{load}"):
        return
    folder = f"{_loads(root, spec)}/open/{load}"
    if not is_written(spark, folder):
        write_rows(df, folder, spec, "overwrite", laid_out, **WHOLE_FOLDER)
    _move_load(spark, root, spec, load)


def _move_load(spark: SparkSession, root: str, spec: TableSpec, load: str) -> None:
    folder, table = f"{_loads(root, spec)}/open/{load}", table_path(root, spec)
    places = [(f"{below}/" if below else "", name) for below, name in data_files(spark, folder)]
    move_all(spark, [(f"{folder}/{place}{name}", f"{table}/{place}{load}-{name}") for place, name in places])
    _close(spark, _loads(root, spec), load)


def finish_loads(spark: SparkSession, root: str, spec: TableSpec) -> None:
    """Complete interrupted loads and replacements, as far as all their rows were written."""
    finish_replacements(spark, table_path(root, spec))
    for load in folders_in(spark, f"{_loads(root, spec)}/open"):
        if is_written(spark, f"{_loads(root, spec)}/open/{load}"):
            _move_load(spark, root, spec, load)


def table_files(spark: SparkSession, table: str) -> list[tuple[str, str, int]]:
    """(partition folder, file name, bytes) of every data file of a table."""
    return [file for file in _files_below(spark, table) if not file[1].startswith(("_", ".")) and not file[0].startswith(("_", "."))]


def _replacements(table: str) -> str:
    parent, name = table.rstrip("/").rsplit("/", 1)
    return f"{parent}/_replacements/{name}"


def replace_files(
    rows: DataFrame | None, table: str, partition_by: str | None, old: list[str], name: str, whole: dict[str, DataFrame] | None = None
) -> None:
    """Put ``rows`` into a table in place of its files ``old`` (paths below the table).

    ``whole`` holds the rows of further partition folders, without the partition column. Each of
    those folders is written by a job of its own, many at a time, so its rows need no shuffle.

    The rows and the list of old files are written first. Then the old files move to a
    folder beside the table, where they stay, and the new ones move in. Files that join
    the table meanwhile are not touched.
    """
    whole = whole or {}
    spark = (next(iter(whole.values())) if rows is None else rows).sparkSession
    folder = f"{_replacements(table)}/open/{name}"
    spark.createDataFrame([(path,) for path in old], "path string").coalesce(1).write.text(f"{folder}/old")
    with ThreadPoolExecutor(MOVERS) as writers:
        list(writers.map(lambda part: part[1].write.option("maxRecordsPerFile", 0).parquet(f"{folder}/new/{part[0]}"), whole.items()))
    # The marker that all rows are written comes last.
    if rows is None:
        mark(spark, f"{folder}/new/_SUCCESS")
    else:
        rows.write.mode("append").option("maxRecordsPerFile", 0).partitionBy(*filter(None, [partition_by])).parquet(f"{folder}/new")
    _finish_replacement(spark, table, name)


def _finish_replacement(spark: SparkSession, table: str, name: str) -> None:
    folder = f"{_replacements(table)}/open/{name}"
    if not is_written(spark, f"{folder}/new"):
        return
    present = {f"{below}/{file}" for below, file, _ in table_files(spark, table)}
    old = [row[0] for row in spark.read.text(f"{folder}/old").collect()]
    move_all(spark, [(f"{table}/{path}", f"{folder}/replaced/{path}") for path in old if path in present])
    new = data_files(spark, f"{folder}/new")
    move_all(spark, [(f"{folder}/new/{below}/{file}", f"{table}/{below}/{name}-{file}") for below, file in new])
    _close(spark, _replacements(table), name)


def finish_replacements(spark: SparkSession, table: str) -> None:
    """Complete the replacements in a table that were interrupted after their rows were written."""
    for name in folders_in(spark, f"{_replacements(table)}/open"):
        _finish_replacement(spark, table, name)


def folders_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies directly in a folder, in order; none if it doesn't exist."""
    fs, top = _file_system(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(top)) if fs.exists(top) else []


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, where = _file_system(spark, path)
    fs.create(where, True).close()


def mark_all(spark: SparkSession, paths: list[str]) -> None:
    """Create many empty files, ``MOVERS`` at a time."""
    with ThreadPoolExecutor(MOVERS) as movers:
        list(movers.map(lambda path: mark(spark, path), paths))


def is_marked(spark: SparkSession, path: str) -> bool:
    fs, where = _file_system(spark, path)
    return fs.exists(where)
