"""Publish results in any output format that Spark supports."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skylag.plans.sessions import run_concurrently
from skylag.sources.filesystem import Folder

CSV_NULL_TEXT = r"\N"

# Default options for a lossless round trip, preserving nulls, empty strings, whitespace,
# quotes and line breaks. The caller's options take precedence.
_LOSSLESS_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "nullValue": CSV_NULL_TEXT,
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
}


def write_result(
    df: DataFrame,
    sink_format: str,
    path: str | None = None,
    *,
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
    **options: str,
) -> None:
    """Write ``df`` to a sink. Existing output is replaced only if ``mode`` is ``"overwrite"``.

    ``path`` may be omitted for connectors that take their target from ``options``.
    """
    writer = (
        df.write.format(sink_format)
        .mode(mode)
        .options(**_merge_format_options(sink_format, options))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


@dataclass(frozen=True)
class Publisher:
    """Writes named results in a single file format, each to its own subdirectory of ``folder``.

    With ``mode="overwrite"``, publishing the same name again replaces the existing output.
    """

    folder: str
    sink_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    mode: str = "errorifexists"

    def require_room_for(self, name: str) -> None:
        """Fail fast, before any expensive work, if existing output would block writing ``name``."""
        output_exists = Folder(SparkSession.active(), self.folder).contains(name)
        if output_exists and self.mode == "errorifexists":
            raise FileExistsError(
                f"{self.folder}/{name} exists, and overwriting was not asked for"
            )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and return a DataFrame that reads the output back."""
        path = f"{self.folder}/{name}"
        write_result(df, self.sink_format, path, mode=self.mode, **self.options)
        reader = df.sparkSession.read.format(self.sink_format).schema(df.schema)
        return reader.options(
            **_merge_format_options(self.sink_format, self.options)
        ).load(path)

    def publish_all(
        self, analyses: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Compute and ``publish`` independent analyses concurrently."""
        actions = {
            name: partial(self._publish_computed, name, analyses[name])
            for name in analyses
        }
        return run_concurrently(SparkSession.active(), actions)

    def _publish_computed(
        self, name: str, analysis: Callable[[], DataFrame]
    ) -> DataFrame:
        return self.publish(name, analysis())


def _merge_format_options(
    sink_format: str, overrides: Mapping[str, str]
) -> dict[str, str]:
    return {**_LOSSLESS_OPTIONS.get(sink_format.lower(), {}), **overrides}
