from stepflow.llm.cli import main

main()
