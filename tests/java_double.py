"""An independent, hand-written reader of Java's Double.valueOf text grammar.

Used only to check the Spark expressions; it walks the text character by
character instead of using the library's pattern.
"""

import math

DIGITS = set("0123456789")
HEX = set("0123456789abcdefABCDEF")


def _digits(s, i, allowed):
    j = i
    while j < len(s) and s[j] in allowed:
        j += 1
    return j


def read_java_double(text):
    """The float Java would read from ``text``, or None when it throws."""
    if text is None:
        return None
    s = text.strip("".join(chr(c) for c in range(0x21)))
    i = 0
    sign = 1.0
    if i < len(s) and s[i] in "+-":
        sign = -1.0 if s[i] == "-" else 1.0
        i += 1
    rest = s[i:]
    if rest == "NaN":
        return math.nan
    if rest == "Infinity":
        return sign * math.inf
    if rest[:2] in ("0x", "0X"):
        j = 2
        k = _digits(rest, j, HEX)
        int_part = rest[j:k]
        frac_part = ""
        if k < len(rest) and rest[k] == ".":
            m = _digits(rest, k + 1, HEX)
            frac_part = rest[k + 1 : m]
            k = m
        if not int_part and not frac_part:
            return None
        if k >= len(rest) or rest[k] not in "pP":
            return None
        k += 1
        e0 = k
        if k < len(rest) and rest[k] in "+-":
            k += 1
        m = _digits(rest, k, DIGITS)
        if m == k:
            return None
        exp = rest[e0:m]
        tail = rest[m:]
        if tail not in ("", "f", "F", "d", "D"):
            return None
        return sign * float.fromhex(f"0x{int_part or '0'}.{frac_part or '0'}p{exp}")
    k = _digits(rest, 0, DIGITS)
    int_part = rest[:k]
    frac_part = ""
    dot = False
    if k < len(rest) and rest[k] == ".":
        dot = True
        m = _digits(rest, k + 1, DIGITS)
        frac_part = rest[k + 1 : m]
        k = m
    if not int_part and not frac_part:
        return None
    exp = ""
    if k < len(rest) and rest[k] in "eE":
        e = k + 1
        if e < len(rest) and rest[e] in "+-":
            e += 1
        m = _digits(rest, e, DIGITS)
        if m == e:
            return None
        exp = rest[k:m]
        k = m
    tail = rest[k:]
    if tail not in ("", "f", "F", "d", "D"):
        return None
    number = (int_part or "0") + ("." + frac_part if dot or frac_part else "") + exp
    return sign * float(number)


def read_reading_line(line):
    """(user, activity, timestamp, x, y, z) for a valid reading line, else None."""
    if line is None:
        return None
    parts = line.split(",")
    if len(parts) < 6:
        return None
    axes = [read_java_double(p) for p in parts[3:6]]
    if any(a is None for a in axes):
        return None
    return (parts[0], parts[1], parts[2], *axes)
