"""Writers: table appends and replaces, exports and the message outbox."""
