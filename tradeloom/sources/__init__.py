"""Readers for landing zone tables, files, web pages, workbooks, delimited text and relational databases."""
