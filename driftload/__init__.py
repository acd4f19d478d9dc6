"""Load JSON change messages with schema drift into Spark tables."""
