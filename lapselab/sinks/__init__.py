"""Writers: whole tables, partition replacement and key merges."""
