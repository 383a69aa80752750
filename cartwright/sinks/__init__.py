"""Writers for every output format, codec and layout the jobs produce."""

from cartwright.sinks.files import (
    read_sequence_file, save_table, table_provider, write_avro, write_csv, write_default,
    write_delimited_text, write_json, write_lines, write_parquet, write_sequence_file,
    write_single_text_file, write_xml,
)

__all__ = [
    "read_sequence_file", "save_table", "table_provider", "write_avro", "write_csv",
    "write_default", "write_delimited_text", "write_json", "write_lines", "write_parquet",
    "write_sequence_file", "write_single_text_file", "write_xml",
]
