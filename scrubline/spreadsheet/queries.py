"""Queries that apply the spreadsheet rules to a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrubline.jobs.cleaning import run_cross_row_checks, write_tables
from scrubline.operators.frames import union_all
from scrubline.plans.catalog import plan_with_foreign_key_checks
from scrubline.session import map_concurrently, run_concurrently
from scrubline.sources.inputs import InputFolder
from scrubline.sources.outputs import OutputFolder
from scrubline.sources.tables import Table
