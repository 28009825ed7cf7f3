"""Jobs about single accounts and the records they open."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from auditlens.jobs.params import EXAMPLE, JobParams, audit, feed
from auditlens.operators import accounts as A
from auditlens.operators.privacy import pseudonymise
from auditlens.sources.feed import parse_feed


def account_sessions(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Working sessions of every account, ended by over 30 idle minutes."""
    return A.account_sessions(audit(spark, data_dir))


def account_activity_scores(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Each account's daily searches against its own 28 days before."""
    return A.account_activity_scores(audit(spark, data_dir))


def account_group_history(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """When each account belonged to which groups."""
    return A.account_group_history(audit(spark, data_dir))


def record_access_history(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Which accounts opened each record, how often and when."""
    return A.record_access_history(audit(spark, data_dir))


def account_retention(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """How many accounts of each starting month are still active in later months."""
    return A.account_retention(audit(spark, data_dir))


def search_outcomes(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """How often, and how soon, a search leads to opening a record."""
    return A.search_outcomes(audit(spark, data_dir))


def feed_group_conflicts(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """Landed events whose groups differ from those their account had at that time."""
    return A.group_conflicts(audit(spark, data_dir), parse_feed(feed(spark, data_dir)))


def audit_pseudonymise(spark: SparkSession, data_dir: str, p: JobParams = EXAMPLE) -> DataFrame:
    """The log without personal data in events before ``pseudonyms_before``.

    The secret is read from the environment variable AUDIT_PSEUDONYM_SECRET.  Without it a
    new one is drawn, so that pseudonyms of different runs can't be linked.
    """
    secret = os.environ.get("AUDIT_PSEUDONYM_SECRET", "").encode() or secrets.token_bytes(32)
    return pseudonymise(audit(spark, data_dir), p.pseudonyms_before, secret)
