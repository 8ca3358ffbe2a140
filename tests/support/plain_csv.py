"""Character-by-character reference parser for the CSV dialect."""

import re

from marketstrata.sources.declarations import SOURCES


def parse(text):
    """Parse ``text`` into records, each a list of fields. Return None if the quoting is malformed."""
    records, fields, pos = [], [], 0

    def is_field_end():
        return pos == len(text) or text.startswith((",", "\n", "\r\n"), pos)

    while pos < len(text) or fields:
        value = ""
        while text.startswith(" ", pos):
            pos += 1
        if text.startswith('"', pos):
            pos += 1
            while not text.startswith('"', pos) or text.startswith('""', pos):
                if pos == len(text):
                    return None
                value += text[pos]
                pos += 2 if text[pos] == '"' else 1
            pos += 1
            while text.startswith(" ", pos):
                pos += 1
            if not is_field_end():
                return None
        else:
            while not is_field_end():
                value += text[pos]
                pos += 1
            value = value.rstrip(" ")
        fields.append(value)
        if not text.startswith(",", pos):
            records.append(fields)
            fields = []
        pos += 2 if text.startswith("\r\n", pos) else 1
    return records


def column_name(header):
    name = "_".join(re.split("[^A-Z0-9_]+", header.strip().upper()))
    return "C_" * name[:1].isdigit() + name


def read_file(file_record):
    """Return a landing file's status and its rows as dicts, omitting empty and NULL values."""
    if file_record["file_name"] not in {source.file_name for source in SOURCES}:
        return "unknown", []
    if file_record["content"] == "":
        return "empty", []
    records = parse(file_record["content"])
    if records is None or len(set(map(len, records))) > 1:
        return "malformed", []
    columns = [column_name(header).lower() for header in records[0]]
    if len(set(columns) - {"", "_loaded_at", "_source_file"}) < len(columns):
        return "malformed", []
    return "sound", [
        {
            column: value
            for column, value in zip(columns, record)
            if value not in ("", "NULL")
        }
        for record in records[1:]
    ]


def load(file_records):
    """Return the rows of each raw table, tagged with their ``_source_file``."""
    return {
        source.raw_table: [
            {**row, "_source_file": file_record["file_path"]}
            for file_record in file_records
            if file_record["file_name"] == source.file_name
            for row in read_file(file_record)[1]
        ]
        for source in SOURCES
    }
