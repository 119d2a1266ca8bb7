"""Shared pieces of the DuckDB SQL that states what the jobs return.

The SQL runs over views named after the tables (tickets,
risk_trees, training_runs) and is used by the tests to check the Spark jobs.
"""

# The escalation label.
LABEL = ("CASE WHEN customer_sentiment IN ('negative', 'very_negative') AND csat_score <= 2 "
         "AND status IN ('closed_no_action', 'open', 'on_hold') THEN 1 ELSE 0 END")

# Unicode white space as Python's str.isspace() defines it, in RE2 syntax.
WHITE_SPACE = (r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")

# The written wall-clock creation time, or NULL when the text does not parse.
CREATED_TS = (
    "CASE WHEN regexp_full_match(created_at, '(\\d{4})-(\\d{2})-(\\d{2})[T ](\\d{2}):(\\d{2}):(\\d{2})"
    "(Z|[+-]\\d{2}:\\d{2})?') AND TRY_CAST(substr(created_at, 12, 2) AS INTEGER) <= 23 "
    "AND TRY_CAST(substr(created_at, 15, 2) AS INTEGER) <= 59 "
    "AND TRY_CAST(substr(created_at, 18, 2) AS INTEGER) <= 59 "
    "THEN try_strptime(substr(created_at, 1, 10) || ' ' || substr(created_at, 12, 8), '%Y-%m-%d %H:%M:%S') END")

HOURS_MISSING = "(resolution_time_hours IS NULL OR isnan(resolution_time_hours))"

COMBINED_TEXT = (
    "CASE WHEN regexp_replace(concat_ws(' ', initial_message, agent_first_reply, "
    "coalesce(resolution_summary, 'unresolved')), '^[{ws}]+|[{ws}]+$', '', 'g') = '' "
    "THEN 'no text available' ELSE regexp_replace(concat_ws(' ', initial_message, agent_first_reply, "
    "coalesce(resolution_summary, 'unresolved')), '^[{ws}]+|[{ws}]+$', '', 'g') END"
).format(ws=WHITE_SPACE)

PRIORITY_CODE = ("CASE priority WHEN 'low' THEN 1 WHEN 'medium' THEN 2 WHEN 'high' THEN 3 "
                 "WHEN 'urgent' THEN 4 ELSE 2 END")


def serving_code(column: str, values: list[str]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return f"coalesce(list_position([{listed}], {column}) - 1, 0)"


def word_count(column: str) -> str:
    return f"len(regexp_extract_all({column}, '[^{WHITE_SPACE}]+'))"
