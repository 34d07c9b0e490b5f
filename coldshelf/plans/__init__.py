"""Jobs that modify stored tables. Each orders its writes so it can be safely interrupted at any point."""
