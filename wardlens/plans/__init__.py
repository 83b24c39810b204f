"""Jobs: each reads the portal's tables from a data folder and composes operators.

Every job takes ``(spark, data_dir)`` plus keyword parameters and returns a
DataFrame; jobs that write tables put them under the session's shared folder.
"""
