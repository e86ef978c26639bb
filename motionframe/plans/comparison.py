"""Patterns of the comparison SQL, in DuckDB's syntax and apart from those of the jobs."""

# Text that reads as a double: padding, a sign, a decimal or hexadecimal float or a name.
PADDING = r"[\x00-\x20]*"
NUMBER = (
    PADDING + r"[-+]?(NaN|Infinity|(([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][-+]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+[.]?|[0-9a-fA-F]*[.][0-9a-fA-F]+)[pP][-+]?[0-9]+)[fFdD]?)" + PADDING
)
# A line whose fields four to six are such numbers.
READING_LINE = f"^[^,]*,[^,]*,[^,]*,{NUMBER},{NUMBER},{NUMBER}(,|$)"
