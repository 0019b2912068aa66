"""End-to-end jobs. Each takes a SparkSession and the input directory and returns its result.

Jobs that publish files or persist tables take an ``output_dir`` and write only to their own
subdirectories. If it is omitted, they use a scratch directory that lasts for the lifetime of the
application.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries. The tests compare
their results.
"""
