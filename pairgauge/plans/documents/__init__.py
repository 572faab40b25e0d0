"""Jobs that write metric documents and query stored documents and run logs."""
