"""Test helper for feeding input to streaming jobs in batches."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq

STREAMS = ("app_log.parquet", "rating_messages.parquet")


class StreamFeeder:
    """Copy a site dataset and deliver each of its two streams in three batch files of consecutive offsets."""

    def __init__(self, site: str, work_dir: Path):
        self.site = Path(site)
        self.source = str(work_dir / "source")
        self.output = str(work_dir / "output")
        for name in STREAMS:
            Path(self.source, name).mkdir(parents=True)
        for table_path in self.site.glob("*.parquet"):
            if table_path.name not in STREAMS:
                shutil.copyfile(table_path, Path(self.source, table_path.name))

    def deliver(self, *batch_ids: int) -> None:
        for name in STREAMS:
            table = pq.read_table(self.site / name)
            table, batch_size = (
                table.sort_by(table.column_names[0]),
                len(table) // 3 + 1,
            )
            for batch_id in batch_ids:
                staging_path = Path(self.source, name, f".{batch_id}")
                pq.write_table(
                    table.slice(batch_id * batch_size, batch_size), staging_path
                )
                staging_path.rename(staging_path.with_name(f"{batch_id}.parquet"))
