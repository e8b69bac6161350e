"""Jobs: each reads the stored tables of a folder and returns (or writes) one result.

Every job takes ``(spark, folder)``, where ``folder`` holds the stored tables; jobs that
write take their output folder from the session's shared folder.
"""
