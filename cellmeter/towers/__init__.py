"""Tower traffic analytics: sessions, load and subscriber mobility."""
