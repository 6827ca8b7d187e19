"""Quality-flag vocabulary of the hourly precipitation format.

Hourly flag1: ``a``/``A`` open and close an accumulation, ``[``/``]`` and
``{``/``}`` open and close a missing or deleted span, ``,`` is informative.
Hourly flag2 ``Q``/``q`` marks an unusable hour.  Daily flag1 ``I``/``P`` marks
an incomplete or partial day.  Values compare exactly; ``' '`` is unset.
"""

# Span markers that open an interval, and those that close one.
OPENERS = ("a", "[", "{")
CLOSERS = ("A", "]", "}")

# Accumulation markers counted per day by the flag audit.
ACCUMULATION = ("a", "A")

# Hourly flag1 values that make a day erroneous, and the flag2 values that do.
HOURLY_ERROR_FLAG1 = ("[", "]", "{", "}")
UNUSABLE_FLAG2 = ("Q", "q")

# Daily flag1 values that mark an erroneous day.
DAILY_ERROR_FLAG1 = ("I", "P")

# Hourly flag1 values that make a month incomplete for hourly totals.
INCOMPLETE_HOURLY_FLAG1 = ("a", "A", ",", "[", "]", "{", "}")

# Flag values the quality rules know, per table and column.
KNOWN_FLAGS = {
    ("hourly_obs", "flag1"): (" ", "a", "A", "[", "]", "{", "}", ","),
    ("hourly_obs", "flag2"): (" ", "Q", "q"),
    ("daily_obs", "flag1"): (" ", "I", "P"),
    ("daily_obs", "flag2"): (" ",),
}

# Placeholder amount carried by marker hours.
PLACEHOLDER_AMOUNT = 99999

# Flag value written on repaired days.
REPAIRED_FLAG = "P"
