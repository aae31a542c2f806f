from parcelyard.llm.cli import main

main()
