"""I/O for table files, INSERT scripts, scratch tables and the warehouse directory."""
