"""Message feed decoding, validation, auditing and publishing."""
