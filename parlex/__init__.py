"""Word statistics over large text corpora, built on Spark DataFrames."""
