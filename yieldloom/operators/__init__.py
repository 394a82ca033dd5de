"""The core transformations, from block headers and node responses to the market history."""
