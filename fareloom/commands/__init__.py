"""CLI subcommands. Each reads its inputs, calls the library and writes the result."""
