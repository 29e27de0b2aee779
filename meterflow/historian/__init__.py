"""Plant historian integration: layout schemas, the outbound feed and archive reports."""
