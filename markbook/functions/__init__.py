"""Column expressions shared by the reports (all built-in, JVM-side)."""

from markbook.functions.columns import (attendance_mark, hour_start, month_start,
                                        normalized_score, session_day, subject_label,
                                        substitute_flag, week_start)

__all__ = ["attendance_mark", "hour_start", "month_start", "normalized_score", "session_day",
           "subject_label", "substitute_flag", "week_start"]
