"""Call graph analysis and detection of suspicious calling patterns."""
