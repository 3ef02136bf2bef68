"""Model-based scores, suggestions and topics."""
