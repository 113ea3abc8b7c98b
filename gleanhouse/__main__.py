from gleanhouse.cli import main

main()
