"""Spark-native cleaning, enrichment and summaries for daily weather panels.

A weather panel holds one row per location per day. The library turns raw API
answers and landed CSV lines into that history, keeps the current revision of
every (location, day), audits and clips outliers, derives calendar, lag,
rolling and scaled model features, enforces data-quality checks and computes
weekly, monthly, seasonal and yearly summaries. Every step is a DataFrame
function, so Spark plans, partitions and shuffles the work.
"""
