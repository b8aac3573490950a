"""Character-by-character reference implementation of the extracts' CSV dialect, used to verify the Spark version."""


def parse(text, delimiter=","):
    """Return all records, including the header, or None if the text ends inside a quoted field."""
    records = []
    fields = []
    value = None
    in_quotes = False
    previous = ""
    for position, character in enumerate(text):
        if character == '"':
            is_escaped_quote = previous == '"' and not in_quotes
            value = (value or "") + ('"' if is_escaped_quote else "")
            in_quotes = not in_quotes
        elif in_quotes or not text.startswith((delimiter, "\n", "\r\n"), position):
            value = (value or "") + character
        elif character != "\r":
            fields, value = [*fields, value], None
            if character == "\n":
                records.append(tuple(fields))
                fields = []
        previous = character
    if fields or value is not None:
        records.append((*fields, value))
    return None if in_quotes else records


def render(records, delimiter=",", line_terminator="\r\n"):
    """Serialize records as CSV text. Empty strings are quoted to distinguish them from nulls."""

    def format_field(value):
        if value is not None and (
            value == "" or set(value) & {delimiter, '"', "\r", "\n"}
        ):
            return '"' + value.replace('"', '""') + '"'
        return value or ""

    return "".join(
        delimiter.join(map(format_field, record)) + line_terminator
        for record in records
    )
