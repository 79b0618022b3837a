"""Parse order documents into typed rows using strict or lenient validation rules."""
