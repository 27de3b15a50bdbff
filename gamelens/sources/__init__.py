"""Declared schemas, readers and writers of the raw game and chat tables."""

from gamelens.sources.schemas import CHAT_TABLES, GAME_TABLES, ID_COLUMNS, SCHEMAS, ALL_TABLES
from gamelens.sources.tables import (read_csv, read_delivered, read_export, read_game_csv, read_table, read_tables,
                                     table_path, write_table)

__all__ = [
    "ALL_TABLES", "CHAT_TABLES", "GAME_TABLES", "ID_COLUMNS", "SCHEMAS",
    "read_csv", "read_delivered", "read_export", "read_game_csv", "read_table", "read_tables", "table_path", "write_table",
]
