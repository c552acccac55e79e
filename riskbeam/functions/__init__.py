"""Column expressions used across the jobs (all JVM-side, no Python UDFs)."""

from riskbeam.functions.numeric import log_abs1p, log_total, nan_to_null, whole_days_between
from riskbeam.functions.payload import coerce_feature_value, parse_payload
from riskbeam.functions.scoring import credit_score, logistic, risk_category, round_probability
from riskbeam.functions.timeparse import parse_event_time, time_parts

__all__ = [
    "coerce_feature_value",
    "credit_score",
    "log_abs1p",
    "log_total",
    "logistic",
    "nan_to_null",
    "parse_event_time",
    "parse_payload",
    "risk_category",
    "round_probability",
    "time_parts",
    "whole_days_between",
]
