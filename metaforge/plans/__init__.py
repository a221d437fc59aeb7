"""Jobs: read a table folder, compose operators, write where a job writes.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds one Parquet
dataset per input table (``<table>.parquet``). Jobs that write put their
output below the shared folder named by ``spark.checkpoint.dir`` (see
``metaforge.session.work_location``) and return what they wrote, read back.
"""
