"""Structured Streaming jobs that read each input table as a landing directory of Parquet files.

Every job stores its checkpoint and output tables in ``output_dir``. When restarted with the same directory, it
resumes from the checkpoint and processes new files without losing or duplicating rows. By default it stops once
all available data is processed, and returns its result table.

Records may be duplicated or arrive arbitrarily late, so no job uses a watermark to drop late data. Deduplication
state is stored on disk in RocksDB, distributed across the shuffle partitions.
"""
