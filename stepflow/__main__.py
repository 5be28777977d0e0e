from stepflow.cli import main

main()
