"""Live views of the stock export read as a stream."""
