"""Inner product search: exact, with an inverted file (IVF) index, or over quantized vectors."""
