"""Reading and writing: project tables, raw feed files, lake layers, the landing area,
the seed dimension, the feed download and the JDBC serving database."""
